import random
import re
from itertools import pairwise

import pytest

from leadtime.llm.license_notices import LICENSE_NOTICES, LICENSE_PHRASES
from leadtime.llm.licenses import scan_licenses
from tests.llm.corpus import (
    JOIN_STRATEGIES,
    make_edge_case_texts,
    run_with_each_plan,
    generate_text,
)
from tests.support import assert_rows_equal

BSD_NOTICE = dict(LICENSE_NOTICES)["bsd"]


def make_corrupted_notice(seed):
    """Return synthetic text containing a license notice with a few words randomly dropped."""
    rng = random.Random(seed)
    words = [
        word for word in rng.choice(LICENSE_NOTICES)[1].split() if rng.random() > 0.07
    ]
    return " ".join(
        [generate_text(seed, rng.randrange(50)), *words, generate_text(-seed, 5)]
    )


ROWS = [
    (1, "MIT License. See the mit\n// license, or the GNU General Public License"),
    (
        2,
        generate_text(1, 19)
        + "\n * "
        + BSD_NOTICE.replace(" and ", " and\n * ").replace("binary", "compiled"),
    ),
    (3, "Licensed under CC BY-NC 4.0. All rights reserved"),
    (4, "submit license, MİT license, apache licenses, general public"),
    (5, f"all rights {generate_text(2, 60)} rights reserved"),
    (6, f"{generate_text('long', 20_000)} Apache License"),
    *((100 + seed, make_corrupted_notice(seed)) for seed in range(150)),
    *make_edge_case_texts(10),
]


def tokenize_words(text):
    return re.findall(
        r"[0-9a-z\x80-\U0010ffff]+", (text or "").encode().lower().decode()
    )


def brute_force_license_match(doc_id, text):
    words = tokenize_words(text)
    stride = max(len(tokenize_words(notice)) for _, notice in LICENSE_NOTICES)
    phrase_matches = [
        (pos, label)
        for phrase, label in LICENSE_PHRASES.items()
        for pos in range(len(words))
        if words[pos : pos + len(phrase.split())] == phrase.split()
    ]
    blocks = [
        set(pairwise(words[pos : pos + 2 * stride + 1]))
        for pos in range(0, len(words), stride)
    ]
    templates = [
        (label, set(pairwise(tokenize_words(notice))))
        for label, notice in LICENSE_NOTICES
    ]
    containment_scores = [
        (len(bigrams & block) / len(bigrams), label)
        for label, bigrams in templates
        for block in blocks
    ]
    notice_matches = [
        (score, label) for score, label in containment_scores if score >= 0.8
    ]
    starts = [pos for pos, _ in phrase_matches]
    labels = (
        ",".join(sorted({label for _, label in matches}))
        for matches in (phrase_matches, phrase_matches + notice_matches)
    )
    position_bounds = min(starts, default=None), max(starts, default=None)
    return (
        doc_id,
        len(words),
        len(phrase_matches),
        *position_bounds,
        *labels,
        max(notice_matches, default=[0.0])[0],
    )


@pytest.fixture(scope="module")
def results(spark):
    return run_with_each_plan(spark, ROWS, scan_licenses)


@pytest.mark.parametrize("plan", JOIN_STRATEGIES)
def test_filtered_scan_matches_brute_force(results, plan):
    assert_rows_equal(results[plan], [brute_force_license_match(*row) for row in ROWS])


def test_labels_license_phrases_and_notices(results):
    by_id = {row.doc_id: tuple(row[1:]) for row in results["broadcast"]}
    assert by_id[1] == (12, 3, 0, 9, "gpl,mit", "gpl,mit", 1.0)
    assert [by_id[doc_id][5] for doc_id in (2, 3, 4, 5, 6)] == [
        "bsd",
        "all-rights-reserved,cc-by-nc",
        "",
        "",
        "apache",
    ]
    assert by_id[10] == (0, 0, None, None, "", "", 0.0)


def test_empty_input_returns_no_rows(results):
    assert results["empty"] == []
