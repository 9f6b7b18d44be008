"""Test that URL verdicts match a brute-force rule scan and are unaffected by hash collisions."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cartlens.llm import jobs
from cartlens.llm.url_filter import RULE_SCHEMA, DigestArray, UrlRules, apply_url_rules
from cartlens.llm.workers import BLOCK_BYTES, MappedTable
from cartlens.sources.literals import create_literal_df
from tests.helpers import assert_rows_equal


def test_handles_tied_duplicate_and_incomplete_rules(spark):
    rules = [("allow", "a.org", "/"), ("block", "org", "/xy"), ("allow", "B.org", None)]
    rules += [("block", "b.org", ""), ("block", None, "/"), (None, "org", "/")]
    expected = [
        ("http://a.org/xy", "a.org", "/xy", "a.org/", "allow"),
        ("http://ca.org/xyz?q", "ca.org", "/xyz", "org/xy", "block"),
        ("http://w.B.ORG", "w.b.org", "", "b.org", "block"),
        ("http://a.org", "a.org", "", None, "ask"),
        (None, "", "", None, "ask"),
    ]
    compiled = UrlRules.compile(create_literal_df(spark, rules, RULE_SCHEMA))
    urls_df = create_literal_df(spark, [row[:1] for row in expected], "url string")
    pages_df = urls_df.selectExpr("url", "1 as host", "2 as rule")
    assert_rows_equal(apply_url_rules(pages_df, compiled, default="ask"), expected)


def test_large_rule_set_is_memory_mapped_in_multiple_blocks(spark, settings):
    settings({"spark.cartlens.mappedBlockBytes": 300_000})
    rules_df = spark.range(0, 40_000, 2).selectExpr(
        "'block' verdict", "id || '.org' host", "'/' path"
    )
    compiled = UrlRules.compile(rules_df)
    pages_df = spark.range(40_000).selectExpr(
        "id % 2 as odd", "'http://www.' || id || '.org/' as url"
    )
    verdict_counts_df = (
        apply_url_rules(pages_df, compiled).groupBy("odd", "verdict").count()
    )
    assert len(compiled.verdicts.table.files) > 2
    assert_rows_equal(verdict_counts_df, [(0, "block", 20_000), (1, "allow", 20_000)])


@pytest.mark.parametrize(
    "block_bytes", [20, 2**24], ids=["mostly empty blocks", "one block"]
)
def test_executors_write_blocks_without_collecting_rules(
    spark, settings, monkeypatch, block_bytes
):
    settings({BLOCK_BYTES.setting: block_bytes, "spark.sql.files.maxRecordsPerFile": 1})
    rules_df = spark.range(0, 10, 2).selectExpr(
        "'block' verdict", "id || '.org' host", "'/' path"
    )
    with monkeypatch.context() as patch:
        patch.setattr(
            type(rules_df), "toArrow", lambda _: pytest.fail("the rules were collected")
        )
        compiled = UrlRules.compile(rules_df)
    pages_df = spark.range(10).selectExpr("id", "'http://www.' || id || '.org/' as url")
    verdicts_df = apply_url_rules(pages_df, compiled).select("id", "verdict")
    assert_rows_equal(verdicts_df, enumerate(["block", "allow"] * 5))


def test_lookup_resolves_hash_collisions(spark):
    present_digest, absent_digest = (
        spark.range(1).select(*[F.xxhash64(F.lit(k)) for k in ("b", "z")]).first()
    )
    block = {
        "digest": [present_digest] * 3 + [absent_digest],
        "key": list("abcd"),
        "value": [1, 2, 3, 4],
    }
    digest_array = DigestArray(
        MappedTable.of_block(spark, pa.table(block).sort_by("digest"))
    )
    assert list(digest_array.find(["z", "b"])) == [(1, 2)]


def test_empty_rules_allow_all_urls_and_invalid_rules_are_rejected(spark):
    pages_df = create_literal_df(spark, [("http://a.org/",)], "url string")
    empty_rules = UrlRules.compile(create_literal_df(spark, [], RULE_SCHEMA))
    assert apply_url_rules(pages_df, empty_rules).first().verdict == "allow"
    for rule in [("deny", "org", "/"), ("block", "org", "en/")]:
        with pytest.raises(ValueError, match="a rule must"):
            UrlRules.compile(create_literal_df(spark, [rule], RULE_SCHEMA))
