"""Filtering documents by a cascade of quality rules that stops at the first one to reject.

A rule is a SQL condition that is true for a bad document. It may use ``text``, its ``words`` (what
lies between ASCII white space) and its ``lines`` (those between line feeds that have a word).

All rules are first timed on a sample. They are then put into one ``CASE``, those with the most
rejections per unit of cost first, so a costly rule sees only the documents that cheap ones let
through. The order decides what a verdict costs and which rule is named for it, never the verdict.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veiljoin.llm.tables import unpack_row_struct

SAMPLE_ROWS = 2_000


def _bind_sql_variables(body: str, **values: str) -> str:
    """SQL in which each name stands for its value, computed once and hiding any such column."""
    for name, value in reversed(values.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def _repeated_words_sql(width: int) -> str:
    """SQL for the number of words that lie in a window of ``width`` words which occurs twice."""
    parts = ", ".join(f"words[i + {step}]" for step in range(width))
    covered = _bind_sql_variables(
        f"aggregate(transform(starts, (at, i) -> least(at - get(starts, i - 1), {width})), 0L,"
        " (total, more) -> total + more)",
        ordered="sort_array(transform(windows, (content, at) -> struct(content, at)))",
        starts="""sort_array(filter(ordered, (this, i) ->
            this.content IN (get(ordered, i - 1).content, get(ordered, i + 1).content)).at)""",
    )
    counted = _bind_sql_variables(
        f"IF(size(array_distinct(windows)) = size(windows), 0L, {covered})",
        windows=f"transform(sequence(0, size(words) - {width}), i -> concat_ws(' ', {parts}))",
    )
    return f"IF(size(words) > {width}, {counted}, 0L)"


def _characters(kind: str) -> str:
    """SQL for the number of the text's characters in a class of a regular expression."""
    return f"bigint(length(text) - length(regexp_replace(text, r'{kind}+', '')))"


MEASURES = {
    "n_words": "bigint(size(words))",
    "word_chars": "bigint(length(concat_ws('', words)))",
    "n_symbols": _characters("[#*$%&|<>]"),
    "n_dup_lines": "bigint(size(lines) - size(array_distinct(lines)))",
    "n_repeat_words": _repeated_words_sql(5),
}
# Conditions on the measures that every corpus should be held to.
BASE_LIMITS = {
    "few_words": "n_words < 10",
    "repeated_passages": "100 * n_repeat_words > 20 * n_words",
}
# Mostly after the Gopher and C4 papers, loosened so that short prose in any language passes.
STYLE_RULES = {
    "symbols": f"{MEASURES['n_symbols']} > 0.4 * size(words)",
    "repeated_lines": f"{MEASURES['n_dup_lines']} > 0.3 * size(lines) + 1",
    "word_length": f"{MEASURES['word_chars']} NOT BETWEEN 2L * size(words) AND 20L * size(words)",
    "few_letters": _characters(r"[^\s\p{L}\p{M}]") + " > 0.4 * length(text)",
    "capitals": _characters(r"\p{Lu}") + " > 0.4 * length(text)",
    "small_vocabulary": "size(array_distinct(words)) < sqrt(size(words))",
    "bullet_list": r"""size(filter(lines, line -> line RLIKE r'\A\s*[-*•‣◦]'))
                       > greatest(0.9 * size(lines), 4)""",
    "cut_lines": """size(filter(lines, line -> endswith(line, '...') OR endswith(line, '…')))
                    > 0.3 * size(lines) + 1""",
    "placeholder": "contains(text, 'orem ipsum') OR contains(text, 'orem Ipsum')",
}
ALL_RULES = STYLE_RULES | {
    name: _bind_sql_variables(
        limit, **{key: sql for key, sql in MEASURES.items() if key in limit}
    )
    for name, limit in BASE_LIMITS.items()
}


def _document_expr(body: str) -> Column:
    """Evaluate SQL over a row's ``text``, ``words`` and ``lines``."""
    # Splitting at one plain character is several times faster than at a pattern.
    spaced = "text"
    for code in range(0x09, 0x0E):
        spaced = f"replace({spaced}, chr({code}), ' ')"
    parts = {
        "text": "coalesce(text, '')",
        "words": f"array_remove(split({spaced}, ' '), '')",
        "lines": r"filter(split(text, '\n'), line -> line RLIKE r'\S')",
    }
    return F.expr(_bind_sql_variables(body, **parts))


class CascadeStep(NamedTuple):
    """A rule in a cascade, with what the sample showed about it.

    Attributes:
        cost: Nanoseconds per document.
        selectivity: The share of the documents that it rejects.
        gain: The share that it rejects and no step before it does.
    """

    name: str
    condition: str
    cost: float
    selectivity: float
    gain: float


@dataclass(frozen=True)
class Cascade:
    """Rules in the order in which they are tried. It serves any table or stream of texts."""

    steps: Sequence[CascadeStep]

    def sql(self) -> str:
        cases = "".join(
            f" WHEN {step.condition} THEN '{step.name}'" for step in self.steps
        )
        return f"CASE{cases} END" if cases else "string(NULL)"

    def rejected_by(self) -> Column:
        """The name of the first rule that rejects the row's ``text``, or null."""
        return _document_expr(self.sql())


def order_rules(
    rules: Mapping[str, str],
    costs: np.ndarray,
    verdicts: np.ndarray,
    shares: np.ndarray,
) -> Cascade:
    """Repeatedly take the rule with the most rejections per cost among the documents still left.

    ``verdicts`` has a column per rule and a row per kind of document, of which ``shares`` says how
    common it is. Ties go to the cheaper rule, and then to the one given first.
    """
    names, steps, left = list(rules), [], shares
    waiting = list(np.argsort(costs, kind="stable"))
    while waiting:
        gains = left @ verdicts
        best = waiting.pop(int(np.argmax(gains[waiting] / costs[waiting])))
        figures = costs[best], shares @ verdicts[:, best], gains[best]
        steps.append(CascadeStep(names[best], rules[names[best]], *map(float, figures)))
        left = left * ~verdicts[:, best]
    return Cascade(steps)


def plan_cascade(
    docs: DataFrame,
    rules: Mapping[str, str] = ALL_RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> Cascade:
    """Time every rule on about ``sample_rows`` documents where they lie, and order the rules.

    A rule whose condition is null rejects nothing. Without any document the order stays as given.
    """
    if not all(name.isidentifier() for name in rules):
        raise ValueError("a rule's name may have only letters, digits and underscores")
    if not rules:
        return Cascade([])
    clock = "bigint(java_method('java.lang.System', 'nanoTime'))"
    timed = (
        f"struct({clock} AS began, ({condition}) <=> true AS rejects, {clock} AS ended)"
        for condition in rules.values()
    )
    spent = (
        F.expr(f"sum(trials[{n}].ended - trials[{n}].began)") for n in range(len(rules))
    )
    outcomes = (
        docs.sample(min(sample_rows / max(docs.count(), 1), 1.0), seed=0)
        .select(_document_expr(f"array({', '.join(timed)})").alias("trials"))
        .groupBy(F.col("trials.rejects"))
        .agg(F.count("*").alias("rows"), F.array(*spent).alias("spent"))
        .collect()
    )
    rows = np.array([outcome.rows for outcome in outcomes])
    verdicts = np.array([outcome.rejects for outcome in outcomes], bool).reshape(
        -1, len(rules)
    )
    nanoseconds = np.array([outcome.spent for outcome in outcomes]).reshape(
        -1, len(rules)
    )
    sampled = max(rows.sum(), 1)
    costs = np.maximum(nanoseconds.sum(axis=0) / sampled, 1)
    return order_rules(rules, costs, verdicts, rows / sampled)


def drop_low_quality(
    docs: DataFrame,
    rules: Mapping[str, str] = ALL_RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """The rows that no rule rejects, with all their columns and repeats, and without a shuffle.

    With the default rules these are the rows that `assess_quality` keeps, but no measure is taken
    that the verdict does not need. Odd rows and empty tables fare as they do there.
    """
    return docs.where(plan_cascade(docs, rules, sample_rows).rejected_by().isNull())


def assess_quality(
    docs: DataFrame,
    rules: Mapping[str, str] = STYLE_RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Every row with its measures, ``base_failed``, ``rejected_by`` and ``kept``.

    The measures are ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (of
    ``#*$%&|<>``), ``n_dup_lines`` (lines equal to an earlier one) and ``n_repeat_words`` (words in
    five-word windows that occur twice or more). A row that breaks `BASE_LIMITS` is rejected by
    ``base``; the others go through the cascade of ``rules``.

    A null text is an empty one: all its measures are zero and it fails. Texts of any length are
    measured whole. Only the text counts, so null ids and repeated rows come back as they are, and
    an empty table gives no rows. Other columns are kept, unless named like one that is added.
    """
    cascade = plan_cascade(docs, rules, sample_rows)
    names = [*MEASURES, "base_failed", "rejected_by"]
    report = _bind_sql_variables(
        f"array(struct({', '.join(names)}))",
        **MEASURES,
        base_failed=" OR ".join(BASE_LIMITS.values()),
        rejected_by=f"IF(base_failed, 'base', {cascade.sql()})",
    )
    # Behind a generator, the report is computed once however many of its fields are used.
    rows = docs.select(F.struct("*").alias("row"), F.inline(_document_expr(report)))
    return unpack_row_struct(
        rows, **{name: F.col(name) for name in names}, kept=F.isnull("rejected_by")
    )
