import random
import re

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import assert_result, make_documents_df
from tests.support import assert_matches_sql, table
from transfer_risk.llm.queries import url_verdicts
from transfer_risk.llm.url_filter import RULES_SCHEMA, apply_url_rules
from transfer_risk.plain_sql import load_sql

SCHEMA = "page_id bigint, url string"
EDGE_CASE_URLS = [
    None,
    "",
    "a.org/x",
    "http://",
    "http://a.org",
    "HTTP://B.A.ORG/X",
    "http://É.a.org/é\U0010ffff",
    "http://a.org:80/x",
    "http://a.org?to=http://b.com/x",
    "http://a.org/x#y/z\nw",
    "http://ba.org/x",
    "http://" + "a." * 3000 + "org/" + "x" * 50_000,
]


def brute_force(url, rules, default):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (
            len(domain + (prefix or "")),
            len(domain),
            domain.lower() + (prefix or ""),
            verdict,
        )
        for domain, prefix, verdict in rules
        if domain
        and verdict
        and f".{host}".endswith(f".{domain.lower()}")
        and path.startswith(prefix or "")
    ]
    return host, path, *(max(matching_rules)[2:] if matching_rules else (None, default))


def test_nested_rules_match_brute_force(spark, either_size):
    rng = random.Random(1)

    def generate_host_and_path():
        labels = rng.choices(["a", "b", "ab", "a-b"], k=rng.randint(0, 3))
        host = ".".join([*labels, rng.choice(["org", "com"])])
        return host, "/" + "".join(rng.choices("xyé/", k=rng.randint(0, 4)))

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(150)
    ]
    rules += [
        ("A.org", None, "allow"),
        (None, "/", "block"),
        ("", "/", "block"),
        ("com", "/", None),
        *rules[:5],
    ]
    urls = [
        *EDGE_CASE_URLS,
        *("https://{}{}".format(*generate_host_and_path()) for _ in range(400)),
        *["http://a.org/xy"] * 300,
    ]
    rows = [
        *enumerate(urls),
        (None, urls[20]),
        (None, None),
        (5, urls[5]),
        (5, urls[30]),
    ]
    pages_df = make_documents_df(spark, rows, SCHEMA).withColumn("verdict", lit(1))
    verdicts_df = apply_url_rules(
        pages_df, table(spark, RULES_SCHEMA, rules), default="block"
    )
    assert_result(
        verdicts_df,
        "page_id host path rule verdict",
        [(i, *brute_force(url, rules, "block")) for i, url in rows],
    )


def test_empty_tables(spark):
    assert (
        apply_url_rules(
            make_documents_df(spark, [], SCHEMA),
            table(spark, RULES_SCHEMA, [("org", "/", "block")]),
        ).collect()
        == []
    )
    unmatched_df = apply_url_rules(
        make_documents_df(spark, [(1, "http://a.org/")], SCHEMA),
        table(spark, RULES_SCHEMA, []),
    )
    assert_result(unmatched_df, "rule verdict", [(None, "allow")])


def test_rejects_unknown_verdict(spark):
    with pytest.raises(Exception, match="unknown verdict: deny"):
        apply_url_rules(
            make_documents_df(spark, [], SCHEMA),
            table(spark, RULES_SCHEMA, [("org", "/", "deny")]),
        )


def test_verdicts_match_reference_sql(spark, small_bank):
    assert_matches_sql(
        url_verdicts(spark, small_bank), load_sql("url_verdicts"), small_bank
    )
