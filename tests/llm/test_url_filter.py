"""Tests for DigestArray and the URL filter rules built on it. All URLs are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tallygrove.errors import InputError
from tallygrove.llm import queries
from tallygrove.llm.digest_array import NOT_FOUND, DigestArray, serialise
from tallygrove.llm.queries_sql import URL_VERDICTS
from tallygrove.llm.url_filter import compile_rules, apply_url_rules
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows

RULES_SCHEMA = "host string, path string, verdict string"


@pytest.mark.parametrize(
    "digest",
    [xxhash.xxh64_intdigest, len, lambda _: 2**64 - 1],
    ids=["real", "weak", "constant"],
)
@pytest.mark.parametrize("stored", [[], ["", "a", "b", "é", "ab", "abc"]])
def test_lookup_handles_hash_collisions(tmp_path, digest, stored):
    (tmp_path / "index").write_bytes(
        serialise(pa.array(stored, pa.string()), np.arange(len(stored)), digest)
    )
    lookup_keys = ["abc", "c", "b", "", "ba", "é", "abcd", "a"]
    actual = DigestArray(str(tmp_path / "index"), digest).look_up(pa.array(lookup_keys))
    assert actual.tolist() == [
        stored.index(key) if key in stored else NOT_FOUND for key in lookup_keys
    ]


def test_query_matches_reference_sql_and_prunes_html_column(
    spark, odd_corpus, medium, empty_corpus, capsys
):
    for tables in odd_corpus, medium:
        expected_columns, expected_rows = tables.sql(URL_VERDICTS)
        result_df = queries.url_verdicts(spark, tables.data_dir)
        assert result_df.columns == expected_columns
        assert_same_rows(result_df, expected_rows)
    result_df.explain()
    plan = capsys.readouterr().out
    assert (
        "html" not in plan and "Exchange" not in plan and plan.count("probe_rules") == 1
    )
    assert queries.url_verdicts(spark, empty_corpus).collect() == []


def test_longest_matching_rule_takes_precedence(spark):
    rng = random.Random(0)

    def random_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab", "é"], k=rng.randint(1, 3)))
        return host, ("/" + "".join(rng.choices("aé/", k=3)))[: rng.randint(0, 4)]

    def expected_row(host, path):
        matches = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best = max(
            matches,
            key=lambda r: (len((r[0] + r[1]).encode()), len(r[0].encode()), r[2]),
            default=None,
        )
        return host, path, best and best[0] + best[1], best[2] if best else "block"

    rules = [
        (*random_host_and_path(), rng.choice(["allow", "block"])) for _ in range(40)
    ]
    rules += [(host, path, "block") for host, path, _ in rules[:5]]
    url_parts = [random_host_and_path() for _ in range(500)]
    pages_df = spark.createDataFrame(
        [(f"http://{host}{path}?q",) for host, path in url_parts], "url string"
    ).coalesce(2)
    result_df = apply_url_rules(
        with_conflicting_columns(pages_df),
        compile_rules(spark.createDataFrame(rules, RULES_SCHEMA)),
        "block",
    )
    assert_same_rows(
        result_df.select("host", "path", "rule", "verdict"),
        [expected_row(*pair) for pair in url_parts],
    )


def test_empty_rule_list_uses_default_verdict(spark):
    result_df = apply_url_rules(
        spark.sql("SELECT 'http://a.b/c' AS url"),
        compile_rules(spark.createDataFrame([], RULES_SCHEMA)),
    )
    assert_same_rows(result_df, [("http://a.b/c", "a.b", "/c", None, "allow")])


def test_rejects_malformed_and_oversized_rule_lists(spark):
    malformed_rules = [
        (None, "/", "block"),
        ("a/b", "", "block"),
        ("a", "b", "block"),
        ("a", "/?", "block"),
        ("a", "/", "no"),
    ]
    with pytest.raises(InputError, match="5 rules"):
        compile_rules(
            spark.createDataFrame(
                [*malformed_rules, ("A", None, "allow")], RULES_SCHEMA
            )
        )
    with pytest.raises(InputError, match="max_bytes"):
        compile_rules(
            spark.createDataFrame([("a", "/", "block")], RULES_SCHEMA), max_bytes=10
        )
