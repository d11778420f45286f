"""Entity resolution that proposes groups for publisher names not matched by any rule.

Blocking avoids comparing all pairs of names. A name's blocking keys (``clue``) are its journals, DOI prefixes,
tokens and spelling without vowels. The name with the most articles in a block is its anchor, and each name is
compared only with the anchors of its own blocks, so the cost is linear in the number of blocking keys.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from greengold.functions.publishers import report_group
from greengold.operators.graph import connected_components
from greengold.operators.joins import lookup_join
from greengold.operators.merge import greatest_per_key
from greengold.plans.warehouse.tables import LIVE
from greengold.sources.scratch import stage
from greengold.sources.store import Store

# Legal suffixes and generic industry terms that do not help identify a publisher.
_STOP_WORDS = (
    "ag and bv co company editions gmbh group inc limited llc ltd media of press publications publisher "
    "publishers publishing sa the verlag"
)
_ACCENTED = "àáâãäåçèéêëìíîïñòóôõöøùúûüýÿ"
_PLAIN = "aaaaaaceeeeiiiinoooooouuuuyy"

# Reaching the default threshold takes a near-identical spelling, or a mix such as shared journals and DOI prefixes.
_SCORE = "least(0.7 * pow(spelling_similarity, 2) + 0.3 * journal_share + 0.3 * prefix_share, 1)"


def build_name_features(articles: DataFrame) -> DataFrame:
    """Return each name's article count, normalized ``spelling`` and rule-based group before and after normalization."""
    names = articles.groupBy("publisher").agg(F.expr("count(*) AS num_articles"))
    normalized_sql = rf"trim(regexp_replace(translate(lower(publisher), '{_ACCENTED}', '{_PLAIN}'), r'[^\p{{L}}\p{{N}}]+', ' '))"
    tokens = F.array_sort(
        F.array_except(F.split("plain", " "), F.split(F.lit(_STOP_WORDS), " "))
    )
    return names.withColumn("plain", F.expr(normalized_sql)).select(
        "publisher",
        "num_articles",
        F.array_join(tokens, " ").alias("spelling"),
        report_group("publisher").alias("rule_group"),
        report_group("upper(plain)").alias("near_group"),
    )


def _spelling_similarity(one: str, other: str) -> Column:
    """Return the normalized Levenshtein similarity (0 to 1) of two spellings, ignoring shared tokens.

    Shared tokens are excluded so that a long one, such as "university", does not inflate the similarity.
    """
    tokens = F.split(one, " ")
    other_tokens = F.split(other, " ")
    left_only, right_only = (
        F.array_join(F.array_except(*pair), "")
        for pair in ((tokens, other_tokens), (other_tokens, tokens))
    )
    distance = F.levenshtein(left_only, right_only) / F.greatest(
        F.length(left_only), F.length(right_only), F.lit(1)
    )
    return F.when(F.col(one) == "", 0.0).otherwise(1 - distance)


def find_best_matches(
    articles: DataFrame, names: DataFrame, min_score: float
) -> DataFrame:
    """Return each ungrouped name's best-matching anchor and score components, if it reaches ``min_score``."""
    article_keys = articles.selectExpr(
        "publisher",
        "stack(2, 'journal', journal_issn_l, 'prefix', substring_index(doi, '/', 1)) AS (kind, clue)",
    )
    spelling_keys = names.selectExpr(
        "publisher",
        "'spelling' AS kind",
        "explode(array_append(split(spelling, ' '), translate(spelling, 'aeiouy ', ''))) AS clue",
        "num_articles AS count",
    )
    blocking_keys = (
        article_keys.groupBy("publisher", "kind", "clue")
        .count()
        .unionByName(spelling_keys)
        .filter("clue != ''")
    )
    anchors = greatest_per_key(blocking_keys, ["kind", "clue"], ["count", "publisher"])
    candidate_pairs = (
        lookup_join(
            blocking_keys,
            anchors.selectExpr("kind", "clue", "publisher AS linked_to"),
            ["kind", "clue"],
        )
        .filter("publisher != linked_to")
        .groupBy("publisher", "linked_to")
        .agg(
            *(
                F.expr(f"sum(IF(kind = '{kind}', count, 0)) AS in_{kind}")
                for kind in ("journal", "prefix")
            )
        )
    )
    ungrouped = lookup_join(
        candidate_pairs,
        names.filter("coalesce(rule_group, near_group) IS NULL"),
        ["publisher"],
    )
    pair_features = lookup_join(
        ungrouped,
        names.selectExpr("publisher AS linked_to", "spelling AS other"),
        ["linked_to"],
    )
    pair_features = pair_features.withColumn(
        "spelling_similarity", _spelling_similarity("spelling", "other")
    )
    scored_pairs = pair_features.selectExpr(
        "publisher",
        "linked_to",
        "spelling_similarity",
        "in_journal / num_articles AS journal_share",
        "in_prefix / num_articles AS prefix_share",
    ).withColumn("score", F.expr(_SCORE))
    return greatest_per_key(scored_pairs, ["publisher"], ["score", "linked_to"]).filter(
        F.col("score") >= min_score
    )


def discover_publisher_groups(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    min_score: float = 0.5,
) -> DataFrame:
    """Propose a group for each publisher name that no rule matches, with match scores for manual review.

    A name joins an existing group if it matches a rule after normalizing case, accents and punctuation, or shares a
    connected component with a member. Other linked names form a new group named after the one with the most articles.
    """
    articles = Store(spark, source, target).read(LIVE).filter("publisher IS NOT NULL")
    names = stage(build_name_features(articles))
    matches = stage(
        names.join(find_best_matches(articles, names, min_score), "publisher", "left")
    )
    edges = matches.selectExpr(
        "publisher AS node", "coalesce(linked_to, publisher) AS neighbour"
    )
    members = matches.join(
        connected_components(edges).withColumnRenamed("node", "publisher"), "publisher"
    )
    # Grouped names link to no other name and the rest link to at most one, so a component has at most one known group.
    groups = members.groupBy("component").agg(
        F.expr("max(coalesce(rule_group, near_group)) AS known_group"),
        F.expr("max_by(publisher, struct(num_articles, publisher)) AS largest"),
        F.expr("count(*) AS size"),
    )
    proposal_sql = "CASE WHEN known_group IS NOT NULL THEN 'known group' WHEN size > 1 THEN 'new group' ELSE 'alone' END"
    return lookup_join(
        members.filter("rule_group IS NULL"), groups, ["component"]
    ).selectExpr(
        "publisher",
        "num_articles",
        "coalesce(known_group, largest) AS proposed_group",
        f"{proposal_sql} AS proposal",
        "linked_to",
        "spelling_similarity",
        "journal_share",
        "prefix_share",
        "score",
    )
