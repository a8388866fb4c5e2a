import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from leadtime.llm import decontamination, simhash
from leadtime.llm.decontamination import find_benchmark_matches, detect_contamination
from tests.llm.corpus import (
    JOIN_STRATEGIES,
    documents,
    replace_words,
    make_edge_case_texts,
    run_with_each_plan,
    generate_text,
)
from tests.support import assert_rows_equal, create_df

PROMPT = "Read the following question and then choose the one best answer to it:"
ITEM_LENGTHS = (6, 9, 13, 14, 23, 24, 38, 39, 300)
BENCHMARK_ITEMS = {size: generate_text(("item", size), size) for size in ITEM_LENGTHS}
BENCHMARK_ITEMS |= {
    1000 + n: f"{PROMPT} {generate_text(('question', n), 5)}" for n in range(10)
}
BENCHMARK_ROWS = [
    *BENCHMARK_ITEMS.items(),
    (14, BENCHMARK_ITEMS[14]),
    (1, "too short"),
    (2, None),
    (3, ""),
]
CONTAMINATED_ROWS = [
    (
        100 * size + offset,
        f"{generate_text(offset, offset)} {BENCHMARK_ITEMS[size]} {generate_text(size, offset % 2 * 7)}",
    )
    for size in ITEM_LENGTHS
    for offset in range(9)
]
ROWS = [
    *CONTAMINATED_ROWS,
    (
        1,
        f"{generate_text(1, 50)}\n> " + BENCHMARK_ITEMS[24].upper().replace(" ", ",\n"),
    ),
    (
        2,
        f"{generate_text(2, 11)} {replace_words(BENCHMARK_ITEMS[39], 20)} {generate_text(3, 40)}",
    ),
    (
        3,
        f"{generate_text('long', 20_000)} {BENCHMARK_ITEMS[9]} {BENCHMARK_ITEMS[1003]}",
    ),
    (4, f"{PROMPT} {generate_text(4, 30)}"),
    (5, " ".join(BENCHMARK_ITEMS[300].split()[:60])),
    (6, " ".join(reversed(BENCHMARK_ITEMS[38].split())) + " too short"),
    (7, " ".join(reversed(BENCHMARK_ITEMS[38].split())) + " too very short"),
    (
        8,
        " ".join(
            [
                generate_text(8, 200),
                *BENCHMARK_ITEMS[300].split()[100:112],
                generate_text(9, 200),
            ]
        ),
    ),
    (
        9,
        " ".join(
            [
                generate_text(8, 200),
                *BENCHMARK_ITEMS[300].split()[100:113],
                generate_text(9, 200),
            ]
        ),
    ),
    *make_edge_case_texts(10),
]


def benchmark(spark, rows):
    return create_df(spark, "item_id long, text string", rows)


@pytest.fixture(scope="module")
def results(spark):
    return run_with_each_plan(
        spark,
        ROWS,
        lambda docs: detect_contamination(
            docs, benchmark(docs.sparkSession, BENCHMARK_ROWS)
        ),
    )


@pytest.mark.parametrize("plan", JOIN_STRATEGIES)
def test_detects_copies_and_excerpts_at_any_offset_but_ignores_prompts_and_short_fragments(
    results, plan
):
    expected = {doc_id: ([doc_id // 100], 1.0) for doc_id, _ in CONTAMINATED_ROWS}
    # Changing one word replaces three of the 37 shingles.
    expected |= {1: ([24], 1.0), 2: ([39], 34 / 40), 3: ([9, 1003], 1.0)}
    # A 60-word excerpt, a 13-word excerpt and a complete two-word item.
    expected |= {5: ([300], 58 / 298), 9: ([300], 11 / 298), 6: ([1], 1.0)}
    assert_rows_equal(
        results[plan],
        [
            (doc_id, doc_id in expected, *expected.get(doc_id, ([], 0.0)))
            for doc_id, _ in ROWS
        ],
    )


def test_empty_tables_have_no_matches(spark, results):
    assert results["empty"] == []
    assert find_benchmark_matches(
        documents(spark, CONTAMINATED_ROWS), benchmark(spark, [])
    ).isEmpty()


def brute_force_contamination(rows, items):
    def get_shingles(words):
        return set(zip(words, words[1:], words[2:]))

    item_frequency = Counter(
        shingle for _, text in items for shingle in get_shingles(text.split())
    )
    for item_id, item in items:
        item_shingles, item_length = get_shingles(item.split()), len(item.split())
        total_weight = sum(1 / item_frequency[shingle] for shingle in item_shingles)
        for doc_id, text in rows:
            words, scored_windows = text.split(), []
            for start in range(1 - item_length, len(words)):
                window_shingles = get_shingles(
                    window := words[max(start, 0) : start + item_length]
                )
                similarity = sum(
                    1 / item_frequency[shingle]
                    for shingle in window_shingles & item_shingles
                ) / (total_weight + len(window_shingles - item_shingles))
                scored_windows.append((-similarity, max(start, 0), len(window)))
            neg_similarity, first_word, n_words = min(scored_windows)
            if -neg_similarity >= 0.5:
                yield doc_id, item_id, -neg_similarity, first_word, n_words


def test_near_duplicate_detection_matches_brute_force_with_chunked_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", 10_000)
    # The items and their corrupted copies are synthetic.
    rng, rows = random.Random(4), []
    items = [
        (size, generate_text(("short", size), size))
        for size in (15, 17, 20, 23, 26, 30, 40, 59)
    ]
    for doc_id, (_, item) in enumerate(items * 50):
        words = item.split()
        for _ in range(rng.randint(1, 3)):
            index = rng.randrange(len(words))
            words[index : index + 1] = rng.choice(
                [["changed"], [], ["added", words[index]]]
            )
        rows.append(
            (
                doc_id,
                " ".join(
                    [
                        generate_text(doc_id, rng.randrange(9)),
                        *words,
                        generate_text(-doc_id, rng.randrange(9)),
                    ]
                ),
            )
        )
    actual = find_benchmark_matches(documents(spark, rows), benchmark(spark, items))
    assert_rows_equal(actual, brute_force_contamination(rows, items))


def test_fingerprint_is_bitwise_majority_of_window(spark):
    rng = random.Random(2)
    features = [rng.getrandbits(64) - 2**63 for _ in range(40)]
    windows = [(width, position) for width in (1, 3, 11, 19, 31) for position in (0, 9)]

    def compute_bitwise_majority(hashes):
        bits = sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
        return bits - 2**64 * (bits >> 63)

    windows_df = create_df(
        spark,
        "width int, position int, features array<long>",
        [(*window, features) for window in windows],
    )
    expected = [
        (
            width,
            position,
            compute_bitwise_majority(features[position : position + width]),
        )
        for width, position in windows
    ]
    assert_rows_equal(simhash.compute_window_fingerprints(windows_df, 31), expected)


def test_hamming_radius_join_matches_brute_force_with_chunked_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(simhash, "BROADCAST_BYTES", 30_000)
    rng = random.Random(3)
    targets = [rng.getrandbits(63) for _ in range(20)]
    bit_masks = [1 << bit for bit in range(63)]
    probes = [
        value ^ sum(rng.sample(bit_masks, num_flips))
        for value in targets * 9
        for num_flips in (0, 7, 8)
    ]

    def create_fingerprint_df(values):
        return create_df(spark, "fingerprint long", zip(values)).withColumn(
            "width", lit(3)
        )

    actual = (
        simhash.join_within_hamming_radius(
            create_fingerprint_df(probes), create_fingerprint_df(targets), 7
        )
        .select("fingerprint", "wanted")
        .distinct()
    )
    assert_rows_equal(
        actual,
        {
            (probe, value)
            for probe in probes
            for value in targets
            if (probe ^ value).bit_count() <= 7
        },
    )
