import random
import re
import string

import pytest
import xxhash

from leadtime.llm import line_dedup
from leadtime.llm.line_dedup import dedup_lines
from leadtime.session import session_settings
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    JOIN_STRATEGIES,
    documents,
    replace_words,
    make_edge_case_texts,
    run_with_each_plan,
    generate_text,
    brute_force_similarity_groups,
)
from tests.support import assert_rows_equal, create_df

LINE = generate_text(1, 60)
FOOTER = generate_text(2, 70)
PASSAGE = generate_text(3, 50)
# Consecutive lines are near-duplicates, but the first and last lines are not.
NEAR_DUPLICATE_CHAIN = [
    replace_words(LINE, *range(0, 8 * steps, 8)) for steps in range(7)
]
ROWS = [
    (
        1,
        f"{NEAR_DUPLICATE_CHAIN[3]}\n\nShare this page\n{generate_text(4, 20)}\nshare this page",
    ),
    (2, f"  SHARE THIS PAGE\r\n{NEAR_DUPLICATE_CHAIN[6]}\n{generate_text(5, 20)}\n"),
    (3, "\n".join(NEAR_DUPLICATE_CHAIN)),
    *(
        (
            10 + n,
            f"{generate_text(('own', n), 12)}\n{replace_words(FOOTER, n, word=f'page{n}')}",
        )
        for n in range(60)
    ),
    *((100 + n, f"{generate_text(('lead', n), 2 + n)} {PASSAGE}") for n in range(40)),
    *make_edge_case_texts(200),
    (None, "Share this page"),
    (300, f"{generate_text(6, 9)}\nShare this page"),
    (300, f"Share this page\n{generate_text(7, 9)}"),
]


def brute_force_line_dedup(rows):
    shingle_sets = {}
    for doc_id, text in rows:
        for line_number, line in enumerate(
            text.split("\n") if text and doc_id is not None else []
        ):
            if normalized := line.strip(" \t\r\f\v").lower():
                shingle_sets[doc_id, text, line_number] = {
                    normalized[pos : pos + 5]
                    for pos in range(max(len(normalized) - 4, 1))
                }
    duplicate_keys = {
        key
        for key, first_key in brute_force_similarity_groups(shingle_sets, 80).items()
        if key != first_key
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line_number, line in enumerate(lines)
            if (doc_id, text, line_number) not in duplicate_keys
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines) - len(
            retained_lines
        )


def reference_band_keys(line, bands, band_rows):
    def hash_int(number, seed=42, size=8):
        return xxhash.xxh64_intdigest(number.to_bytes(size, "little"), seed)

    shingles = (
        line[pos : pos + 5].encode("utf-32-be") for pos in range(max(len(line) - 4, 1))
    )
    rng = random.Random(0)
    hashes = [xxhash.xxh64_intdigest(shingle, 42) >> 33 for shingle in shingles]
    for band in range(bands):
        multipliers = [rng.getrandbits(32) | 1 for _ in range(band_rows)]
        key, sketch = hash_int(band, size=4), 0
        for row, multiplier in enumerate(multipliers):
            min_hash = min(value * multiplier % 2**32 for value in hashes)
            key = hash_int(min_hash, key)
            sketch = sketch | (hash_int(min_hash) & 3) << 10 >> 2 * row
        yield ((key << 12 | sketch) + 2**63) % 2**64 - 2**63


@pytest.fixture(scope="module")
def results(spark):
    return run_with_each_plan(spark, ROWS, dedup_lines)


@pytest.mark.parametrize("plan", JOIN_STRATEGIES)
def test_keeps_first_line_of_each_duplicate_group(results, plan):
    assert_rows_equal(
        [(row.doc_id, row.text, row.lines_removed) for row in results[plan]],
        brute_force_line_dedup(ROWS),
    )


def test_removes_transitive_duplicates_and_preserves_blank_lines(results):
    texts = {row.doc_id: row.text for row in results["broadcast"]}
    assert (
        texts[1]
        == f"{NEAR_DUPLICATE_CHAIN[3]}\n\nShare this page\n{generate_text(4, 20)}"
    )
    assert (texts[2], texts[3]) == (f"{generate_text(5, 20)}\n", "")
    assert texts[11] == generate_text(("own", 1), 12) and texts[139].endswith(PASSAGE)


def test_deduplicates_typical_length_lines_differing_by_one_character_or_word(spark):
    # Synthetic lines, each paired with a corrupted copy.
    rows = []
    for length in range(60, 151, 5):
        for language in ("north", "east"):
            char_edit_line, word_edit_line = (
                generate_text((edit_type, length), 40, language)[:length]
                for edit_type in ("character", "word")
            )
            rows.append(
                (
                    len(rows),
                    f"{char_edit_line}\n{char_edit_line[:30]}7{char_edit_line[31:]}",
                )
            )
            rows.append(
                (
                    len(rows),
                    f"{word_edit_line}\n{word_edit_line.replace(' ', ' on ', 1)}",
                )
            )
    actual_df = dedup_lines(documents(spark, rows)).select(
        "doc_id", "text", "lines_removed"
    )
    assert_rows_equal(
        actual_df, [(doc_id, text.split("\n")[0], 1) for doc_id, text in rows]
    )


def test_recall_at_threshold_is_independent_of_line_length(spark):
    # Synthetic lines of random letters, each paired with a copy missing a fifth of its shingles.
    rng = random.Random(1)
    sizes = (5, 10, 20, 100)
    num_pairs = 2000
    lines = [
        (size, "".join(rng.choices(string.ascii_lowercase, k=size + 4)))
        for size in sizes * num_pairs
    ]
    rows = [
        (n, f"{line}\n{line[: -size // 5]}", None, str(size))
        for n, (size, line) in enumerate(lines)
    ]
    removed_by_size = dict(
        dedup_lines(documents(spark, rows))
        .groupBy("source")
        .sum("lines_removed")
        .collect()
    )
    assert all(
        0.997 * num_pairs <= removed_by_size[str(size)] <= num_pairs for size in sizes
    ), removed_by_size


def test_bands_are_batched_and_false_positives_do_not_fetch_text(spark, monkeypatch):
    # Synthetic lines that share a third of their shingles and so collide in many single-row bands, plus one true pair.
    rows = [
        (n, f"{generate_text('common', 10)} {generate_text(n, 10, 'east')}")
        for n in range(30)
    ]
    rows += [(30, LINE), (31, f"{LINE}!")]
    batch_counts = []
    shared_buckets = line_dedup.shared_buckets

    def spy_shared_buckets(members, small_bucket):
        batch_counts.append((members.count(), members.select("id").distinct().count()))
        return shared_buckets(members, small_bucket)

    monkeypatch.setattr(line_dedup, "shared_buckets", spy_shared_buckets)
    monkeypatch.setattr(line_dedup, "_KEYS_AT_ONCE", 32 * 40, raising=False)
    actual_df = dedup_lines(
        documents(spark, rows), threshold=0.95, bands=80, band_rows=1
    )
    assert_rows_equal(actual_df.filter("lines_removed > 0").select("doc_id"), [(31,)])
    assert batch_counts[:-1] == [(32 * 40, 32)] * 2 and batch_counts[-1][1] == 2


@pytest.mark.parametrize(("bands", "band_rows"), [(24, 6), (7, 5), (2, 25)])
def test_batched_band_keys_match_reference_minhash(spark, bands, band_rows):
    texts = [
        "ab",
        "são paulo 🚚",
        LINE[:35].lower() + "x",
        LINE[:36].lower() + "x",
        FOOTER.lower(),
    ]
    lines_df = create_df(
        spark, "id long, text string", [*enumerate(texts), (0, texts[0])]
    )
    expected = [
        (n, n == 0, *reference_band_keys(text, bands, band_rows))
        for n, text in enumerate(texts)
    ]
    assert (
        sorted(
            map(
                tuple,
                line_dedup._compute_minhash_signatures(
                    lines_df, 5, bands, band_rows
                ).collect(),
            )
        )
        == expected
    )


def test_minhash_skips_overflow_checks_and_preserves_session_ansi_mode(spark, capsys):
    with session_settings(
        spark, {"spark.sql.ansi.enabled": "true", "spark.sql.adaptive.enabled": "false"}
    ):
        line_dedup._compute_minhash_signatures(
            create_df(spark, "id long, text string", [(1, LINE)]), 5, 24, 6
        ).explain("codegen")
        assert spark.conf.get("spark.sql.ansi.enabled") == "true"
    generated_code = capsys.readouterr().out
    assert "multiplyExact" not in generated_code
    # The JVM does not JIT-compile methods above this bytecode size.
    assert (
        0 < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))) < 8000
    )


def test_codegen_does_not_pass_shingles_to_each_min_aggregate(spark, capsys):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        line_dedup._compute_minhash_signatures(
            create_df(spark, "id long, text string", [(1, LINE)]), 5, 24, 6
        ).explain("codegen")
    param_lists = re.findall(
        r"void \w+_doAggregate_min_\d+\((.*?)\)", capsys.readouterr().out
    )
    assert param_lists and max(len(params.split(",")) for params in param_lists) <= 3


def test_band_keys_match_reference_minhash_for_all_line_lengths(spark):
    # Synthetic lines of random letters whose lengths cover every end position within a row of shingles.
    letters = "".join(random.Random(2).choices(f"{string.ascii_lowercase}ã🚚", k=110))
    texts = [(length, letters[:length]) for length in range(1, len(letters) + 1)]
    signatures = line_dedup._compute_minhash_signatures(
        create_df(spark, "id long, text string", texts), 5, 24, 6
    ).collect()
    assert sorted(map(tuple, signatures)) == [
        (n, False, *reference_band_keys(text, 24, 6)) for n, text in texts
    ]


def test_preserves_other_columns(results):
    assert all(
        row[name] == "extra"
        for row in results["broadcast"]
        for name in CONFLICTING_COLUMN_NAMES
    )


def test_empty_input_returns_no_rows(results):
    assert results["empty"] == []
