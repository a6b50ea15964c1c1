import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_binary_array,
    collect_by_doc_id,
    generate_text,
)
from tillhouse.llm.quality_rules import (
    apply_quality_rules,
    fit_beta_prior,
    text_statistics,
)


def plain_statistics(text):
    text = text or ""
    tokenize = re.compile(r"[^\x20\x09-\x0D]+").findall
    words = tokenize(text)
    lines = [line for line in text.split("\n") if tokenize(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(5)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_text_statistics_match_reference():
    rng = random.Random(2)
    parts = [
        "a",
        "a",
        "A",
        "é",
        "#",
        "<b>",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r\n",
        " ",
        "😀",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(80))) for _ in range(400)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a b c d e",
        "a b c d e",
        "x " * 6,
        generate_text(0, 30_000) * 2,
        None,
    ]
    actual = zip(*text_statistics(to_binary_array(texts)).values())
    assert list(actual) == [plain_statistics(text) for text in texts]


def test_flags_hosts_by_smoothed_failure_rate(spark, at_both_sizes):
    # Synthetic hosts, mapped to their (good, bad) document counts.
    hosts = {f"site{n}.example": (40 - n % 7, n % 7) for n in range(60)}
    hosts |= {
        "https://www.Spam.example/page?id=1": (8, 92),
        "tiny.example": (1, 1),
        None: (1, 30),
    }
    texts = [
        (source, generate_text(n, 40) if n < n_good else "buy now")
        for source, (n_good, n_bad) in hosts.items()
        for n in range(n_good + n_bad)
    ]
    rows = [(doc_id, *row) for doc_id, row in enumerate(texts)]
    result_df = apply_quality_rules(
        spark.createDataFrame(rows, "doc_id long, source string, text string")
    )
    rows = result_df.collect()
    rates = {row.host: row.host_failure_rate for row in rows}
    assert {row.host for row in rows if row.host_failed} == {"spam.example"}
    assert 0.8 < rates["spam.example"] < 0.92
    assert rates["tiny.example"] < 0.3 and rates[None] is None
    assert all(
        row.kept == (row.n_words == 40 and row.host != "spam.example") for row in rows
    )


def test_rule_threshold_boundaries(spark):
    phrase = generate_text(9, 5)
    cases = [
        (generate_text(1, 9), True, False),
        (generate_text(1, 10), False, True),
        (f"{phrase} {generate_text(2, 40)} {phrase}", False, True),
        (f"{phrase} {generate_text(2, 39)} {phrase}", True, False),
        (generate_text(3, 20) + "#" * 6, False, True),
        (generate_text(3, 20) + "#" * 7, False, False),
        (generate_text(4, 17) + "\nmenu" * 3, False, True),
        (generate_text(4, 16) + "\nmenu" * 4, False, False),
        (generate_text(5, 10) + "x" * 200, False, False),
        (None, True, False),
    ]
    rows = [(doc_id, None, case[0]) for doc_id, case in enumerate(cases)]
    docs_df = spark.createDataFrame(rows, "doc_id long, source string, text string")
    actual = collect_by_doc_id(apply_quality_rules(docs_df))
    assert [
        (actual[n].text, actual[n].base_failed, actual[n].kept) for n in sorted(actual)
    ] == cases


def test_recovers_beta_prior_from_simulated_hosts():
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 60, 50_000)
    rates = rng.binomial(sizes, rng.beta(2, 8, len(sizes))) / sizes
    prior = fit_beta_prior(
        len(sizes), rates.mean(), rates.var(ddof=1), (1 / sizes).mean()
    )
    assert prior == pytest.approx((2, 8), rel=0.1)
