"""Test URL rules, features and boosted trees. All URLs are synthetic."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gasboard.llm import queries
from gasboard.llm.boosting import BoostingSettings, fit_boosted_trees
from gasboard.llm.urls import (
    Rule,
    entropy,
    longest_matching_rule,
    label_by_rules,
    train_url_model,
)
from gasboard.sql_checks import load_sql
from tests.builders import assert_same_rows, evaluate, run_duckdb_query
from tests.llm.samples import random_words, table

LABELLED_URL_SCHEMA = "url string, label int"
PAGE_SCHEMA = "page_id long, url string"


def labelled_url(seed):
    rng, (host, page) = random.Random(seed), random_words(seed, 2)
    if seed % 6 == 0:
        return f"https://{host}.test/{page}", 1
    if seed % 6 == 1:
        return f"https://{host}.example/{page}?a={rng.randrange(10**6)}&b=1&c=2", 1
    return (
        f"https://{host}.example/{page}{rng.choice(['', '/', '.html', '?page=2'])}",
        0,
    )


def test_entropy_matches_character_level_shannon_entropy(spark):
    texts = ["", "aaaa", "ab", "http://é.example/🙂🙂"]
    actual = evaluate(
        spark, "url string", [(text,) for text in texts], entropy(F.col("url"))
    )
    char_probs = ([n / len(text) for n in Counter(text).values()] for text in texts)
    assert actual == pytest.approx(
        [-sum(p * math.log2(p) for p in probs) for probs in char_probs]
    )


def test_stump_takes_newton_step_on_each_side_of_best_split(spark):
    rows = [(i % 2, i // 10, int(i >= 30)) for i in range(40)]
    train_df = spark.createDataFrame(rows, "noise int, size int, label int")
    model = fit_boosted_trees(
        train_df, ["noise", "size"], BoostingSettings(1, 1, learning_rate=1)
    )
    (tree,), p = model.trees, 10.5 / 41
    assert tree.splits == {1: ("size", 2.0)}
    steps = {
        2: -30 * p / (30 * p * (1 - p) + 1),
        3: 10 * (1 - p) / (10 * p * (1 - p) + 1),
    }
    assert tree.values == pytest.approx(steps, abs=1e-5)


def test_classifies_unseen_urls_without_python_udfs(spark, capsys):
    rows = [*map(labelled_url, range(600)), (None, 0), ("", None), ("x://y", 5)]
    model = train_url_model(
        table(spark, LABELLED_URL_SCHEMA, rows), BoostingSettings(n_trees=3, depth=2)
    )
    holdout = {seed: labelled_url(seed) for seed in range(1000, 1200)}
    result_df = model.judge(
        table(spark, PAGE_SCHEMA, [(i, url) for i, (url, _) in holdout.items()])
    )
    expected = [(i, "block" if label else "allow") for i, (_, label) in holdout.items()]
    assert_same_rows(result_df.select("page_id", "verdict"), expected)
    result_df.explain()
    plan = capsys.readouterr().out
    assert "EvalPython" not in plan and "InArrow" not in plan


def test_longest_rule_takes_precedence_and_edge_case_urls_are_classified(spark):
    model = train_url_model(table(spark, LABELLED_URL_SCHEMA, []))
    rules = [
        Rule("allow", "org", "/"),
        Rule("block", "a.org", "/x"),
        Rule("allow", "org", "/xyz"),
    ]
    long_path = "/" + "ab/" * 30_000
    cases = [
        (1, "HTTP://WWW.A.ORG/x1?q=/y#z", "www.a.org", "/x1", "a.org/x", "block"),
        (2, "http://a.org/xyz", "a.org", "/xyz", "a.org/x", "block"),
        (3, "http://aa.org/x", "aa.org", "/x", "org/", "allow"),
        (4, "http://a.org/X", "a.org", "/X", "org/", "allow"),
        (5, "http://a.org?u=http://b.org/", "a.org", "", None, "allow"),
        (6, "a.org/x", "", "", None, "allow"),
        (7, f"://É.net{long_path}", "É.net", long_path, None, "allow"),
        *[(None, None, "", "", None, "allow")] * 2,
    ]
    pages_df = table(spark, PAGE_SCHEMA, [case[:2] for case in cases])
    assert_same_rows(
        model.judge(pages_df, rules), [(case[0], *case[2:], 0.5) for case in cases]
    )
    assert model.judge(pages_df.limit(0), rules).collect() == []


def test_applies_large_rule_list(spark):
    rules = [
        Rule("block" if i % 2 else "allow", f"site{i}.test", "/") for i in range(600)
    ]
    cases = [(f"http://www.site{i}.test/a", i % 2) for i in (0, 1, 300, 599)]
    pages_df = table(
        spark, LABELLED_URL_SCHEMA, [*cases, ("http://site600.test/", None)]
    )
    assert_same_rows(label_by_rules(pages_df, rules), pages_df.select("url", "label"))


def test_rule_host_is_case_insensitive_and_unknown_verdict_is_rejected(spark):
    pages_df = table(
        spark,
        LABELLED_URL_SCHEMA,
        [("http://spam.test/A", 1), ("http://spam.test/a", None)],
    )
    labelled_df = label_by_rules(pages_df, [Rule("block", "Spam.TEST", "/A")])
    assert_same_rows(labelled_df, pages_df.select("url", "label"))
    with pytest.raises(ValueError, match="must allow or block"):
        longest_matching_rule([Rule("deny", "spam.test", "/")])


def test_rule_verdicts_match_reference_sql_on_sample_pages(spark, sample_dir):
    result_df = queries.url_verdicts(spark, sample_dir)
    rule_verdict = F.when(F.col("rule").isNotNull(), F.col("verdict"))
    expected = run_duckdb_query(load_sql("rule_verdicts"), sample_dir)
    assert_same_rows(
        result_df.select("page_id", "host", "path", "rule", rule_verdict), expected
    )
    assert_same_rows(result_df.select("verdict").distinct(), [("allow",), ("block",)])
