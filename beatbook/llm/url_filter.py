"""Classify URLs using allow/block lists and association rules mined from labelled examples."""

from collections.abc import Mapping

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    concat,
    explode,
    expr,
    lit,
    struct,
    transform,
    when,
)

from beatbook.functions import to_aliased_columns, quoted
from beatbook.llm.stages import column, workspace
from beatbook.llm.urls import ascii_lower, extract_host, extract_path, extract_query
from beatbook.operators.joins import join_lookup
from beatbook.sources.scratch import materialize

RULE_SCHEMA = "body array<string>, rarest string, confidence double, support double"
VERDICTS = ("allow", "block")

# Every URL token contains a colon, so none can collide with this label item.
_UNWANTED_LABEL = "unwanted"


def url_tokens(url: str) -> str:
    """Extract a URL's distinct alphabetic tokens, prefixed by component, as in ``host:shop``."""
    components = {
        "host": extract_host(url),
        "path": extract_path(url),
        "query": extract_query(url),
    }
    token_exprs = [
        rf"transform(regexp_extract_all(lower({text}), r'\p{{L}}+', 0), word -> '{component}:' || word)"
        for component, text in components.items()
    ]
    return f"array_distinct(concat({', '.join(token_exprs)}))"


def mine_block_rules(
    labelled_urls: DataFrame,
    url_column: str = "url",
    label_column: str = "unwanted",
    min_confidence: float = 0.7,
    min_support: float = 0.001,
    min_examples: int = 5,
) -> DataFrame:
    """Mine the minimal token sets that predict an unwanted URL, using FP-growth.

    The unwanted URLs containing a rule's ``body`` must number at least ``min_examples`` and make
    up at least ``min_support`` of all labelled URLs. At least ``min_confidence`` of the URLs
    containing it must be unwanted. A rule is pruned if a proper subset of its body is also a rule.
    ``rarest`` is the body's least frequent token.

    Rows with a null URL or label are ignored, and the rest are deduplicated by URL and label. The
    result is empty if there are too few unwanted URLs.
    """
    spark = labelled_urls.sparkSession
    examples = labelled_urls.select(
        column(url_column, "string").alias("url"),
        column(label_column, "boolean").alias("unwanted"),
    )
    with workspace(spark) as materialize_temp:
        examples = examples.dropna().distinct()
        examples = materialize_temp(
            examples.select("*", *to_aliased_columns(tokens=url_tokens("url")))
        )
        total_count, unwanted_count = examples.selectExpr(
            "count(*)", "count_if(unwanted)"
        ).first()
        min_count = max(min_examples, min_support * total_count, 1)
        if unwanted_count < min_count:
            return spark.createDataFrame([], RULE_SCHEMA).limit(0)

        items = materialize_temp(_find_frequent_items(examples, min_count))
        baskets = materialize_temp(_build_baskets(examples, items, min_confidence))
        basket_count = baskets.count()
        fp_growth = FPGrowth(
            minSupport=(min_count - 1e-6) / basket_count, minConfidence=min_confidence
        )
        item_rules = fp_growth.fit(baskets).associationRules.filter(
            f"consequent[0] = '{_UNWANTED_LABEL}'"
        )
        item_rules = item_rules.withColumn(
            "support", F.round(col("support") * basket_count) / total_count
        )
        rules = materialize_temp(_expand_item_rules(item_rules, items))
        redundant_rules = _match_mined_rules(
            rules.selectExpr("body AS tokens"), rules
        ).filter("body != tokens")
        return materialize(
            rules.join(
                redundant_rules.selectExpr("tokens AS body"), "body", "left_anti"
            )
        )


def classify_urls(
    pages: DataFrame,
    mined_rules: DataFrame,
    listed_rules: Mapping[str, str] | DataFrame | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Return each page's id, ``host``, ``path``, ``rule``, ``verdict`` and best mined rule.

    ``listed_rules`` maps a host and path prefix, such as ``example.com/en/``, to ``allow`` or
    ``block``. A rule matches that host and its subdomains; the longest match becomes the page's
    ``rule`` and sets its verdict. Any other page is blocked if it has all tokens of a mined rule.
    ``mined_rule`` and ``confidence`` report the highest-confidence match, with ties going to the
    rule that sorts last.

    Pass large lists as a DataFrame of ``rule`` and ``verdict``, which has no size limit. Rows with
    a null rule are ignored, and ``block`` takes precedence if a rule has both verdicts.

    A URL that is null or lacks ``://`` has an empty host and path and is allowed. Ids may be null
    or duplicated, and other columns are ignored.
    """
    parsed_urls = pages.select(
        col(quoted(id_column)).alias("page"), column(url_column, "string").alias("url")
    ).select(
        "page",
        *to_aliased_columns(
            host=extract_host("url"), path=extract_path("url"), tokens=url_tokens("url")
        ),
    )
    mined_matches = materialize(
        _match_mined_rules(parsed_urls.select("tokens").distinct(), mined_rules)
        .groupBy("tokens")
        .agg(*to_aliased_columns(mined="max(struct(confidence, body))"))
    )
    urls_with_rules = join_lookup(parsed_urls, mined_matches, ["tokens"], "left")
    if isinstance(listed_rules, DataFrame):
        urls_with_rules = join_lookup(
            urls_with_rules,
            _match_listed_rules(parsed_urls, listed_rules),
            ["host", "path"],
            "left",
        )
    else:
        urls_with_rules = urls_with_rules.withColumn(
            "listed", _longest_listed_rule(listed_rules or {})
        )
    return urls_with_rules.select(
        col("page").alias(id_column),
        "host",
        "path",
        *to_aliased_columns(
            rule="listed.rule",
            verdict="coalesce(listed.verdict, IF(mined IS NULL, 'allow', 'block'))",
            mined_rule="array_join(mined.body, ' ')",
            confidence="mined.confidence",
        ),
    )


def _find_frequent_items(examples: DataFrame, min_count: float) -> DataFrame:
    """Find tokens that are frequent in unwanted URLs, merging those that always co-occur.

    Without merging, every subset of the tokens common to a site's URLs would be a frequent itemset.
    """
    aggregations = to_aliased_columns(
        urls="count(*)",
        unwanted_urls="count_if(unwanted)",
        holders="bit_xor(xxhash64(url, unwanted))",
    )
    return (
        examples.selectExpr("url", "unwanted", "explode(tokens) AS token")
        .groupBy("token")
        .agg(*aggregations)
        .filter(col("unwanted_urls") >= min_count)
        .groupBy("holders", "urls", "unwanted_urls")
        .agg(*to_aliased_columns(item="min(token)", tokens="collect_list(token)"))
    )


def _build_baskets(
    examples: DataFrame, items: DataFrame, min_confidence: float
) -> DataFrame:
    """Build baskets of ``items``, collecting frequent items to the driver as FP-growth also does.

    An item that meets ``min_confidence`` alone is part of no other minimal rule, so it gets its own
    basket. This avoids enumerating combinations of a site's many predictive tokens.
    """
    is_standalone = dict(
        items.select("item", expr("unwanted_urls / urls") >= min_confidence).collect()
    )

    def filter_items(standalone: bool) -> Column:
        names = [item for item in is_standalone if is_standalone[item] == standalone]
        return F.filter("tokens", lambda token: token.isin(names))

    baskets = array_append(
        transform(filter_items(True), lambda item: array(item)), filter_items(False)
    )
    items_expr = (
        f"IF(unwanted, array_append(basket, '{_UNWANTED_LABEL}'), basket) AS items"
    )
    return examples.select("unwanted", explode(baskets).alias("basket")).selectExpr(
        items_expr
    )


def _expand_item_rules(item_rules: DataFrame, items: DataFrame) -> DataFrame:
    """Expand the merged items in each rule's antecedent back into their tokens."""
    exploded_rules = item_rules.selectExpr(
        "antecedent", "confidence", "support", "explode(antecedent) AS item"
    )
    aggregations = to_aliased_columns(
        body="sort_array(flatten(collect_list(tokens)))",
        rarest="min(struct(urls, item)).item",
        confidence="max(confidence)",
        support="max(support)",
    )
    return (
        exploded_rules.join(items, "item")
        .groupBy("antecedent")
        .agg(*aggregations)
        .drop("antecedent")
    )


def _match_mined_rules(token_sets: DataFrame, rules: DataFrame) -> DataFrame:
    """Match ``tokens`` to the rules they contain, with each rule's rarest token as the join key."""
    postings = token_sets.selectExpr("tokens", "explode(tokens) AS rarest")
    return join_lookup(postings, rules, ["rarest"]).filter(
        "size(array_except(body, tokens)) = 0"
    )


def _match_listed_rules(parsed_urls: DataFrame, listed_rules: DataFrame) -> DataFrame:
    """Return each matched ``host`` and ``path`` with its longest matching rule as ``listed``.

    Paths are truncated to the prefix lengths of their site's rules and equi-joined, which avoids a
    cross product for sites with many rules and many pages.
    """
    rules = listed_rules.filter("rule IS NOT NULL")
    if (
        invalid_row := rules.filter(f"(verdict IN {VERDICTS}) IS NOT TRUE")
        .select("rule")
        .first()
    ):
        raise ValueError(
            f"The verdict of {invalid_row.rule} must be one of {', '.join(VERDICTS)}."
        )
    site = ascii_lower("substring_index(rule, '/', 1)")
    rules = rules.groupBy("rule").agg(*to_aliased_columns(verdict="max(verdict)"))
    rules = rules.select(
        "*", *to_aliased_columns(site=site, start=f"substr(rule, length({site}) + 1)")
    )
    with workspace(parsed_urls.sparkSession) as materialize_temp:
        rules = materialize_temp(rules)
        prefix_lengths = materialize_temp(
            rules.selectExpr("site", "length(start) AS cut").distinct()
        )
        max_labels = (
            prefix_lengths.selectExpr("max(size(split(site, '[.]')))").first()[0] or 1
        )
        host_suffixes = f"transform(sequence(1, {max_labels}), labels -> substring_index(host, '.', -labels))"
        urls_by_site = parsed_urls.selectExpr(
            "host", "path", f"explode(array_distinct({host_suffixes})) AS site"
        )
        prefixes = join_lookup(urls_by_site, prefix_lengths, ["site"]).filter(
            "cut <= length(path)"
        )
        prefixes = prefixes.selectExpr(
            "host", "path", "site", "left(path, cut) AS start"
        )
        matches = join_lookup(prefixes, rules, ["site", "start"]).groupBy(
            "host", "path"
        )
        return materialize(
            matches.agg(
                *to_aliased_columns(listed="min(struct(-length(rule), rule, verdict))")
            )
        )


def _longest_listed_rule(listed_rules: Mapping[str, str]) -> Column:
    cases = []
    for rule in sorted(listed_rules, key=lambda rule: (-len(rule), rule)):
        if listed_rules[rule] not in VERDICTS:
            raise ValueError(
                f"The verdict of {rule} must be one of {', '.join(VERDICTS)}."
            )
        host, slash, path = rule.partition("/")
        host_matches = concat(lit("."), "host").endswith(f".{host.lower()}")
        result = struct(
            lit(rule).alias("rule"), lit(listed_rules[rule]).alias("verdict")
        )
        cases.append(when(host_matches & col("path").startswith(slash + path), result))
    return coalesce(*cases, lit(None).cast("struct<rule: string, verdict: string>"))
