"""A small synthetic shop dataset covering every data quality issue that the source tables may contain.

Every table is skewed: one hot key accounts for about a third of the rows.
"""

import random
from datetime import date, datetime, timedelta

from tests.support import INF, NAN

MALFORMED_TIMESTAMPS = (
    None,
    "",
    "n/a",
    "0000-00-00 00:00:00",
    "2017-02-30 10:00:00",
    "2017-03-01",
    "2017-03-01T10:00:00",
    "2017-03-01 24:00:00",
    "2017-03-01 10:00:00\n",
    " 2017-03-01 10:00:00",
)
BOUNDARY_TIMES = (
    datetime(2016, 10, 16, 0, 30),
    datetime(2017, 1, 31, 23, 59, 59),
    datetime(2017, 2, 1),
    datetime(2017, 2, 18, 23, 30),
    datetime(2017, 4, 30, 23, 59, 59),
    datetime(2017, 5, 31, 23, 59, 59),
    datetime(2017, 7, 29, 23, 59, 59),
    datetime(2017, 7, 30),
    datetime(1969, 12, 30, 23, 59, 58),
)
CITIES = (
    "São Vel",
    "sao vel",
    " SÃO \t VEL ",
    "São Vel",
    'mor, "old"\ntown',
    "Çuru",
    "curu",
    " ",
    "",
    None,
)
COMMENTS = (
    None,
    "",
    "NA",
    "null",
    " ",
    'said "no",\r\nthen\\',
    "\r",
    "😀\t",
    "long " * 5000,
)
STATES = ("AA", "AA", "BB", "aa", "", None)
ORDERS, ZIPS, SELLERS, PRODUCTS = 600, 30, 15, 20


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = _RandomValueGenerator(seed)
    return _generate_export_tables(rng) | _generate_log_tables(rng)


class _RandomValueGenerator(random.Random):
    def key(self, count: int) -> int:
        """Return a skewed foreign key. Key 0 is hot, and the last two keys have no match in the referenced table."""
        return 0 if self.random() < 1 / 3 else self.randrange(count + 2)

    def maybe(self, value, *edge_cases):
        return self.choice(edge_cases or (None,)) if self.random() < 0.08 else value

    def number(self, low: float, high: float, digits: int = 2) -> float | None:
        return self.maybe(
            round(self.uniform(low, high), digits), None, NAN, INF, -INF, 0.0, -0.0
        )

    def zip_code(self) -> int | None:
        return self.maybe(1000 + self.key(ZIPS))

    def time(self, start: datetime, days: float) -> datetime:
        return start + timedelta(seconds=self.randrange(int(days * 86400)))

    def text_of(self, timestamp: datetime) -> str | None:
        return self.maybe(str(timestamp), *MALFORMED_TIMESTAMPS)


def _generate_order(rng: _RandomValueGenerator, index: int) -> dict:
    purchased_at = rng.maybe(rng.time(datetime(2017, 1, 20), 200), *BOUNDARY_TIMES)
    delivered_at = purchased_at + timedelta(
        hours=rng.maybe(int(rng.lognormvariate(5.2, 0.7)), -1, 0, 71, 72, 696, 5000)
    )
    return {
        "order_id": f"o{index}",
        "customer_id": f"c{rng.key(ORDERS)}",
        "order_status": rng.choice(
            ["delivered"] * 14
            + ["shipped", "canceled", rng.maybe("", None, "Delivered")]
        ),
        "order_purchase_timestamp": rng.text_of(purchased_at),
        "order_approved_at": rng.text_of(rng.time(purchased_at, 2)),
        "order_delivered_carrier_date": rng.text_of(rng.time(purchased_at, 5)),
        "order_delivered_customer_date": rng.text_of(delivered_at),
        "order_estimated_delivery_date": rng.text_of(rng.time(purchased_at, 25)),
    }


def _generate_export_tables(rng: _RandomValueGenerator) -> dict[str, list[dict]]:
    def generate_order_positions(count: int) -> list[tuple[str, int]]:
        """Return (order ID, position) pairs. Positions increment within each order but do not always start at 1."""
        last_position, rows = {}, []
        for order_id in (f"o{rng.key(ORDERS)}" for _ in range(count)):
            last_position[order_id] = (
                last_position.get(order_id, rng.maybe(0, -1, 1)) + 1
            )
            rows.append((order_id, last_position[order_id]))
        return rows

    categories = ("toys", "Toys", "bed", "untranslated", "", None)
    reviews = [
        {
            "review_id": f"r{rng.key(400)}",
            "order_id": f"o{rng.key(ORDERS)}",
            "review_score": rng.randint(1, 5),
            "review_comment_title": rng.choice(COMMENTS[:-1]),
            "review_comment_message": rng.maybe(None, *COMMENTS),
            "review_creation_date": "2017-08-01 00:00:00",
            "review_answer_timestamp": rng.choice(
                ["2017-08-02 00:00:00", "2017-08-03 00:00:00", "n/a", ""]
            ),
        }
        for _ in range(700)
    ]
    return {
        "shop_orders": [_generate_order(rng, index) for index in range(ORDERS)],
        "order_items": [
            {
                "order_id": order_id,
                "order_item_id": position,
                "product_id": f"p{rng.key(PRODUCTS)}",
                "seller_id": f"s{rng.key(SELLERS)}",
                "shipping_limit_date": rng.text_of(
                    rng.time(datetime(2017, 1, 20), 200)
                ),
                "price": rng.number(1, 300),
                "freight_value": rng.number(0, 40, 0),
            }
            for order_id, position in generate_order_positions(1300)
        ],
        "sellers": [
            {
                "seller_id": f"s{index}",
                "seller_zip_code_prefix": None if index == 1 else rng.zip_code(),
                "seller_city": rng.choice(CITIES),
                "seller_state": rng.choice(STATES),
            }
            for index in range(SELLERS)
        ],
        "shop_customers": [
            {
                "customer_id": f"c{index}",
                "customer_unique_id": f"u{rng.key(300)}",
                "customer_zip_code_prefix": rng.zip_code(),
                "customer_city": rng.choice(CITIES),
                "customer_state": rng.choice(STATES),
            }
            for index in range(ORDERS)
        ],
        "geolocation": [
            {
                "geolocation_row": row_number,
                "geolocation_zip_code_prefix": (
                    zip_code := rng.maybe(1000 + rng.key(ZIPS - 2))
                ),
                "geolocation_lat": (
                    None
                    if zip_code == 1003
                    else rng.maybe(rng.number(-25, -20, 0), 95.0, 12.25)
                ),
                "geolocation_lng": rng.number(-50, -45, 0),
                "geolocation_city": rng.choice(CITIES),
                "geolocation_state": rng.choice(STATES),
            }
            for row_number in rng.sample(range(5000), 900)
        ],
        "products": [
            {
                "product_id": f"p{index}",
                "product_category_name": rng.choice(categories),
                "product_name_lenght": rng.maybe(rng.randint(5, 60)),
                "product_description_lenght": None,
                "product_photos_qty": 1,
                "product_weight_g": rng.number(0, 900),
                "product_length_cm": NAN,
                "product_height_cm": 0.1,
                "product_width_cm": rng.number(1, 50),
            }
            for index in range(PRODUCTS)
        ],
        "order_payments": [
            {
                "order_id": order_id,
                "payment_sequential": position,
                "payment_type": rng.choice(["boleto", "voucher", None]),
                "payment_installments": rng.maybe(rng.randint(0, 3)),
                "payment_value": rng.number(0, 500),
            }
            for order_id, position in generate_order_positions(900)
        ],
        "order_reviews": reviews + reviews[:40],
        "category_translation": [
            {"product_category_name": "toys", "product_category_name_english": "games"},
            {
                "product_category_name": "bed",
                "product_category_name_english": "untranslated",
            },
        ],
    }


def _generate_request(rng: _RandomValueGenerator, request_id: int) -> dict:
    zip_code = rng.maybe(
        1000 + rng.key(ZIPS), '"01000"', "1000.0", "1000.5", "null", '"10-00"', "true"
    )
    lat = rng.maybe(round(rng.uniform(-25, 20), 3), '"-23.5"', "999", '""', "[1]")
    body = f'{{"seller_zip_code_prefix": {zip_code}, "customer_lat": {lat}, "customer_lng": {-40 - request_id % 9}}}'
    return {
        "request_id": request_id,
        "received_at": rng.time(datetime(2017, 6, 1), 55),
        "body": rng.maybe(body, None, "", "{}", body[:30], f"[{body}]", body + " x"),
    }


def _generate_log_tables(rng: _RandomValueGenerator) -> dict[str, list[dict]]:
    requests = [_generate_request(rng, request_id) for request_id in range(302)]
    return {
        "delivery_requests": requests + [requests[rng.key(300)] for _ in range(300)],
        "prediction_log": [
            {
                "log_id": index,
                "purchase_dt": rng.maybe(
                    day := date(2017, 4, 28) + timedelta(rng.randrange(88))
                ),
                "logged_at": rng.time(
                    datetime(day.year, day.month, day.day), rng.maybe(1, 30)
                ),
                "seller_zip_code_prefix": rng.zip_code(),
                "customer_lat": (
                    None if day.isocalendar().week == 24 else rng.number(-25, -5, 4)
                ),
                "customer_lng": (
                    -46.0 if day.isocalendar().week == 25 else rng.number(-47, -45, 0)
                ),
                "delivery_time": rng.maybe(rng.randint(-1, 30)),
                "prediction": (
                    28.0 if index % 3 == 0 else rng.number(-2, 26 + day.month, 1)
                ),
            }
            for index in range(1500)
        ],
        "tuning_runs": [
            {
                "run_id": f"run{index}",
                "experiment_name": rng.choice(
                    ["delivery-params", "Delivery-Params", f"study{rng.randrange(9)}"]
                ),
                "lifecycle_stage": rng.maybe("active", "deleted", "Active"),
                "run_status": rng.choice(["FINISHED", "FAILED"]),
                "started_at": datetime(2017, 4, rng.randint(1, 9)),
                "iterations": rng.maybe("2.0", None, "many", "nan"),
                "learning_rate": rng.maybe("0.2", None, " 2e-1 ", "inf"),
                "depth": rng.maybe("3", None, ""),
                "l2_leaf_reg": rng.maybe("2.5"),
                "rmse": rng.maybe(round(rng.uniform(3, 6), 1), None, NAN, -INF),
            }
            for index in range(200)
        ],
    }
