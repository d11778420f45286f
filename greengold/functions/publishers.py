"""Rules that map publisher name variants to canonical publisher groups."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

OTHER_GROUP = "other"


@dataclass(frozen=True)
class Rule:
    """Assigns a publisher name to ``group`` if it matches all of ``phrases``.

    Phrases are regular expressions. They match as whole words and ignore ASCII case.
    """

    group: str
    phrases: tuple[str, ...]


def rule(group: str, *phrases: str) -> Rule:
    """Create a :class:`Rule` from a group name and its phrases."""
    return Rule(group, phrases)


# Rules for the twenty publisher groups in the open-access reports. The first match wins.
REPORT_RULES = (
    rule("Elsevier", "elsevier"),
    rule("Wiley", "wiley"),
    rule("Springer", "springer"),
    rule("Taylor & Francis", "informa"),
    rule("Taylor & Francis", "taylor", "francis"),
    rule("OUP", "oxford university press"),
    rule("SAGE", "sage publication.*"),
    rule("MDPI AG", "(?-i:MDPI)"),
    rule("IEEE", "institute of electrical and electronics engineers|ieee"),
    rule("American Chemical Society", "american chemical society"),
    rule("IOP Publishing", "iop publishing"),
    rule("Wolters Kluwer Health", "wolters kluwer health"),
    rule("Royal Society of Chemistry", "royal society of chemistry"),
    rule("Cambridge University Press", "cambridge university press"),
    rule("Georg Thieme Verlag KG", "georg thieme"),
    rule("Public Library of Science", "public library of science"),
    rule("BMJ Publishing", "bmj publishing"),
    rule("Walter de Gruyter", "walter de gruyter"),
    rule("SciELO", "scielo"),
    rule("Hindawi Limited", "hindawi limited"),
    rule("EDP Sciences", "edp sciences"),
)

# Rules for the six publisher groups in the scrape metrics. Here "francis" matches in lower case only;
# changing that would break continuity with the stored time series.
SCRAPE_RULES = (
    rule("Elsevier", "elsevier"),
    rule("Wiley", "wiley"),
    rule("Springer", "springer"),
    rule("Taylor & Francis", "informa"),
    rule("Taylor & Francis", "taylor", "(?-i:francis)"),
    rule("OUP", "oxford university press"),
    rule("SAGE", "sage publication.*"),
)

# Word character classes, used to enforce word boundaries around a phrase.
ASCII_WORD = "[A-Za-z0-9_]"
UNICODE_WORD = r"[\p{L}\p{Nd}_]"


def first_matching_group(
    name_expr: str, rules: tuple[Rule, ...], word_chars: str = ASCII_WORD
) -> Column:
    """Return the group of the first rule that matches the SQL expression ``name_expr``, or null if none does."""

    def quote_literal(text: str) -> str:
        return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"

    def match_sql(phrase: str) -> str:
        return f"{name_expr} RLIKE " + quote_literal(
            f"(?is)(?<!{word_chars})(?:{phrase})(?!{word_chars})"
        )

    when_clauses = [
        f"WHEN {' AND '.join(map(match_sql, r.phrases))} THEN {quote_literal(r.group)}"
        for r in rules
    ]
    return F.expr(f"CASE {' '.join(when_clauses)} END")


def report_group(name_expr: str) -> Column:
    """Return the publisher group used in reports, or null if no rule matches."""
    return first_matching_group(name_expr, REPORT_RULES)


def scrape_group(name_expr: str) -> Column:
    """Return the publisher group used in scrape metrics, or null if no rule matches."""
    return first_matching_group(name_expr, SCRAPE_RULES, UNICODE_WORD)
