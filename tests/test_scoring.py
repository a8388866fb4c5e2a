import csv
import json

import pytest

from leadtime.operators.requests import FIELDS
from leadtime.plans.scoring import answer_requests, score_file

FEATURES_DDL = "seller_zip_code_prefix long, customer_lat double, customer_lng double"
FEATURE_ROWS = [
    (1000, -23.5, -46.5),
    (1000, -23.5, -46.5),
    (99999, -5.25, None),
    (None, None, -35.0),
]


def write_file(path, header, rows):
    with open(path, "w", newline="") as file:
        csv.writer(file).writerows([header, *rows])
    return path.as_uri()


def test_missing_feature_column_raises_before_writing_output(spark, trained, tmp_path):
    path = write_file(tmp_path / "short.csv", FIELDS[:2], [(1000, -23.5)])
    with pytest.raises(ValueError, match="customer_lng"):
        score_file(spark, trained, path, str(tmp_path / "scored"))
    assert not (tmp_path / "scored").exists()


def test_scoring_raises_without_trained_model(spark, config):
    with pytest.raises(FileNotFoundError, match="no complete model"):
        answer_requests(spark, config)
