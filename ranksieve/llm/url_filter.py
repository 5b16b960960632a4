"""Judging URLs by rules and, where no rule fits, by a ratio of two character language models.

Allowed and blocked URLs, known from the rules or from a labelled table, each train a variable-order
Markov model: a context counts only if its class saw it often enough, and is blended with the next
shorter one by Witten-Bell smoothing. A URL's ``log_ratio`` is the difference of its two
log-likelihoods per character. Known URLs held out of training calibrate that into a probability.

Everything is done with built-in functions, and the models stay distributed tables.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    exp,
    explode,
    expr,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    translate,
    when,
)

from ranksieve.llm.texts import hashable_columns, to_valid_text, unique_column_name
from ranksieve.operators.skew import HotKeys, lookup_join
from ranksieve.workspace import materialize, measure, scratch

VERDICTS = ("allow", "block")

# What a model that has seen nothing gives to any character.
_BASE_PROBABILITY = 1 / 128

_HELD_OUT_ONE_IN = 5

# Log-ratios are summed as whole multiples of this, so the order of the rows cannot matter.
_NAT_RESOLUTION = 1e-9

# Keeps the calibration finite when the held-out URLs of a class all score alike.
_MIN_VARIANCE = 1e-3


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a host and all its subdomains, on the paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if (
            self.verdict not in VERDICTS
            or not self.host
            or self.host != self.host.lower()
        ):
            raise ValueError(
                f"need a verdict of {VERDICTS} and a lower-case host: {self!r}"
            )

    def __str__(self) -> str:
        return self.host + self.path


def _extract_host(url: Column) -> Column:
    return translate(
        regexp_extract(url, "://([^/?#]*)", 1), ascii_uppercase, ascii_lowercase
    )


def _normalize_url(url: Column) -> Column:
    """What the models read: the URL without its scheme, and with its host in lower case."""
    return concat(_extract_host(url), regexp_replace(url, r"(?s)\A.*?://[^/?#]*", ""))


def apply_rules(
    pages: DataFrame, rules: Sequence[UrlRule], url_col: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, and the ``rule`` that fits with its ``verdict``, or else nulls.

    The host follows the first ``://`` and has A-Z lower-cased; without ``://``, host and path are
    empty. The longest rule wins, and among equally long ones a block.
    """
    url = to_valid_text(url_col)
    dotted = concat(lit("."), "host")
    fitting = [
        when(
            dotted.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            array(lit(str(rule)), lit(rule.verdict)),
        )
        for rule in sorted(
            rules, key=lambda r: (-len(str(r)), r.verdict == "allow", str(r))
        )
    ]
    best = coalesce(*fitting, lit(None).cast("array<string>"))
    return pages.withColumns(
        {
            "host": _extract_host(url),
            "path": regexp_extract(url, "://[^/?#]*([^?#]*)", 1),
        }
    ).withColumns({"rule": best[0], "verdict": best[1]})


def _explode_ngrams(urls: DataFrame, order: int) -> DataFrame:
    """A row for each character of each URL, and its end, with the ``order`` characters before."""
    framed = concat(lit("\x02" * order), "spelling", lit("\x03"))
    grams = regexp_extract_all(framed, lit(f"(?s)(?=(.{{{order + 1}}}))."), 1)
    return urls.select("url_no", "teaches", explode(grams).alias("gram"))


def _ngram_weights(grams: DataFrame, order: int, min_context: int) -> DataFrame:
    """Each gram's log-ratio, from a table of grams with their counts under either verdict."""
    suffixes = grams.selectExpr(
        "*", f"explode(sequence(0, {order})) AS depth"
    ).selectExpr(
        "*",
        "right(gram, depth + 1) AS suffix",
        "left(right(gram, depth + 1), depth) AS context",
    )
    counts = materialize(
        suffixes.filter("allow + block > 0")
        .groupBy("context", "suffix")
        .agg(*(F.sum(verdict).alias(verdict) for verdict in VERDICTS))
    )
    contexts = materialize(
        counts.groupBy("context").agg(
            *(F.sum(verdict).alias(f"{verdict}_total") for verdict in VERDICTS),
            *(
                count_if(col(verdict) > 0).alias(f"{verdict}_kinds")
                for verdict in VERDICTS
            ),
        )
    )
    asked = suffixes.drop(*VERDICTS)
    known = lookup_join(asked, counts.drop("context"), "suffix", "left")
    known = lookup_join(known, contexts, "context", "left", like=asked).fillna(0)

    def probability(verdict: str) -> str:
        n = f"at.{verdict}"
        total = f"at.{verdict}_total"
        kinds = f"at.{verdict}_kinds"
        blend = f"if({total} >= {min_context}, ({n} + {kinds} * p) / ({total} + {kinds}), p)"
        return f"aggregate(depths, double({_BASE_PROBABILITY}), (p, at) -> {blend})"

    depth = struct("depth", *VERDICTS, *contexts.drop("context").columns)
    log_ratio = f"ln({probability('block')} / {probability('allow')})"
    return (
        known.groupBy("gram")
        .agg(sort_array(collect_list(depth)).alias("depths"))
        .selectExpr("gram", f"bigint({log_ratio} / {_NAT_RESOLUTION}) AS weight")
    )


def _with_log_ratios(urls: DataFrame, order: int, min_context: int) -> DataFrame:
    """Add ``log_ratio`` to distinct URLs, of which some have a verdict that they teach."""
    places = _explode_ngrams(urls, order)
    grams = materialize(
        places.groupBy("gram").agg(
            count("*").alias("n_places"),
            *(
                count_if(col("teaches") == verdict).alias(verdict)
                for verdict in VERDICTS
            ),
        )
    )
    weights = materialize(_ngram_weights(grams.drop("n_places"), order, min_context))
    hot = HotKeys.from_counts(grams, ["gram"], "n_places")
    ratios = (
        lookup_join(
            places.drop("teaches"), weights.hint("shuffle_hash"), "gram", hot=hot
        )
        .groupBy("url_no")
        .agg(expr(f"sum(weight) / count(*) * {_NAT_RESOLUTION} AS log_ratio"))
    )
    return urls.join(ratios, "url_no")


def _calibrated_probability(seen: dict[str, float]) -> Column:
    """The probability of a block, if held-out log-ratios are normal with a common variance."""
    n_allow = seen["n_allow"]
    n_block = seen["n_block"]
    slope, intercept = 1.0, 0.0
    if n_allow and n_block and seen["mean_block"] > seen["mean_allow"]:
        scatter = n_allow * seen["variance_allow"] + n_block * seen["variance_block"]
        variance = max(scatter / (n_allow + n_block), _MIN_VARIANCE)
        slope = (seen["mean_block"] - seen["mean_allow"]) / variance
        midpoint = (seen["mean_block"] + seen["mean_allow"]) / 2
        intercept = math.log(n_block / n_allow) - slope * midpoint
    return 1 / (1 + exp(-(slope * col("log_ratio") + intercept)))


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    examples: DataFrame | None = None,
    *,
    order: int = 4,
    min_context: int = 3,
    threshold: float = 0.5,
    url_col: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``log_ratio`` and ``block_probability``.

    The verdict is the rule's; without one, ``block`` if the probability exceeds ``threshold``. The
    models look back up to ``order`` characters, over contexts seen ``min_context`` times or more,
    and read the whole URL but for its scheme. Unless the held-out URLs have both verdicts and the
    models tell them apart, the probability is the logistic of the plain log-ratio. So with nothing
    to learn from, everything is allowed.

    ``examples`` is a table of any size with further URLs and their ``verdict``. They teach the
    models, but overrule nothing. A URL known under both verdicts teaches ``block``, and a row with
    a null URL or any other verdict teaches nothing.

    A repeated URL is learned from once, and all its rows get the same result. A null URL is judged
    as the empty string, and an empty table gives an empty result.
    """
    if order < 0 or min_context < 1:
        raise ValueError("need order >= 0 and min_context >= 1")
    ruled = apply_rules(pages, rules, url_col).drop("log_ratio", "block_probability")
    key = unique_column_name(ruled, "spelling")
    ruled = ruled.withColumn(key, _normalize_url(to_valid_text(url_col)))
    known = ruled.select(col(key).alias("spelling"), "verdict")
    if examples is not None:
        usable = examples.filter(
            col(url_col).isNotNull() & col("verdict").isin(*VERDICTS)
        )
        known = known.union(
            usable.select(_normalize_url(to_valid_text(url_col)), "verdict")
        )

    held_out = {
        v: f"if(verdict = '{v}' AND teaches IS NULL, log_ratio, NULL)" for v in VERDICTS
    }
    moments = {
        f"{name}_{verdict}": f"{aggregate}({ratio})"
        for verdict, ratio in held_out.items()
        for name, aggregate in (
            ("n", "count"),
            ("mean", "avg"),
            ("variance", "var_pop"),
        )
    }
    with scratch(pages.sparkSession) as keep:
        urls = materialize(
            known.groupBy("spelling")
            .agg(F.max("verdict").alias("verdict"))
            .selectExpr(
                "*",
                f"if(pmod(xxhash64(spelling), {_HELD_OUT_ONE_IN}) > 0, verdict, NULL) AS teaches",
                "monotonically_increasing_id() AS url_no",
            )
        )
        scored, seen = measure(
            _with_log_ratios(urls, order, min_context), keep, **moments
        )

    scores = scored.select(
        col("spelling").alias(key),
        "log_ratio",
        _calibrated_probability(seen).alias("block_probability"),
    )
    by_model = when(col("block_probability") > threshold, "block").otherwise("allow")
    return (
        lookup_join(ruled, scores, key, spread=hashable_columns(ruled))
        .withColumn("verdict", coalesce("verdict", by_model))
        .drop(key)
    )
