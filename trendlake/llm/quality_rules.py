"""Quality rules that are learned, yet readable: an ordered list of threshold conjunctions.

Sequential covering on labelled statistics: a rule for bad documents grows one condition at a time
by information gain, is pruned on rows it has not seen, and the documents it covers are set aside
before the next rule is learned. The list becomes one Spark ``CASE WHEN`` expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.llm.scratch import written
from trendlake.llm.text_stats import ratios, text_stats
from trendlake.llm.training import training_rows

MAX_RULES = 12
MAX_CONDITIONS = 4
#: A rule must be right this often on the rows kept for pruning.
LEAST_PRECISION = 0.7
CANDIDATE_THRESHOLDS = 64


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        x = table[self.feature]
        return x > self.threshold if self.above else x <= self.threshold

    def column(self) -> Column:
        x = ratios()[self.feature]
        return x > F.lit(self.threshold) if self.above else x <= F.lit(self.threshold)

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def covers(rule: Rule, table: dict[str, np.ndarray]) -> np.ndarray:
    out = np.ones(len(next(iter(table.values()))), bool)
    for condition in rule:
        out &= condition.holds(table)
    return out


def _grow(table: dict[str, np.ndarray], bad: np.ndarray, rows: np.ndarray) -> Rule:
    """Adds the condition with the highest FOIL gain until only bad rows are left."""
    rule: Rule = ()
    while len(rule) < MAX_CONDITIONS and (~bad[rows]).any():
        y = bad[rows]
        before = np.log2(max(y.mean(), 1e-9))
        best, gain = None, 1e-6
        for name, values in table.items():
            x = values[rows]
            cuts = np.unique(np.quantile(x, np.linspace(0, 1, CANDIDATE_THRESHOLDS + 1)[:-1], method="lower"))
            order = np.sort(x), np.sort(x[y])
            above_cut = order[0][np.minimum(np.searchsorted(order[0], cuts, "right"), len(x) - 1)]
            low, low_bad = (np.searchsorted(v, cuts, "right") for v in order)
            for above, n, p in ((False, low, low_bad), (True, len(x) - low, len(order[1]) - low_bad)):
                score = p * (np.log2(np.maximum(p, 1e-9) / np.maximum(n, 1)) - before)
                k = int(np.argmax(score))
                if score[k] > gain:
                    best, gain = Condition(name, above, float((cuts[k] + above_cut[k]) / 2)), score[k]
        if best is None:
            break
        rule = (*rule, best)
        rows = rows[best.holds({k: v[rows] for k, v in table.items()})]
    return rule


def _prune(rule: Rule, table: dict[str, np.ndarray], bad: np.ndarray) -> tuple[Rule, float]:
    """The beginning of the rule with the best (hits - misses) / covered, and its precision."""
    best, worth, precision = rule, -2.0, 0.0
    for k in range(1, len(rule) + 1):
        y = bad[covers(rule[:k], table)]
        if len(y) and 2 * y.mean() - 1 > worth + 1e-9:
            best, worth, precision = rule[:k], 2 * y.mean() - 1, float(y.mean())
    return best, precision


def learn_rules(table: dict[str, np.ndarray], bad: np.ndarray, seed: int = 1) -> list[Rule]:
    """An ordered list of rules for the rows where ``bad`` holds; empty if there is nothing to learn."""
    rules: list[Rule] = []
    draw = np.random.default_rng(seed)
    rest = np.arange(len(bad))
    while len(rules) < MAX_RULES and bad[rest].sum() >= 2:
        for_growing = draw.random(len(rest)) < 2 / 3
        grow, prune = rest[for_growing], rest[~for_growing]
        if not bad[grow].any():
            break
        rule = _grow(table, bad, grow)
        if not rule:
            break
        rule, precision = _prune(rule, {k: v[prune] for k, v in table.items()}, bad[prune])
        if precision < LEAST_PRECISION:
            break
        rules.append(rule)
        rest = rest[~covers(rule, {k: v[rest] for k, v in table.items()})]
    return rules


def rule_number(rules: list[Rule]) -> Column:
    """Number of the first rule that a document meets, from 1; null where none holds."""
    out = F.lit(None).cast("int")
    for k, rule in reversed(list(enumerate(rules, 1))):
        met = rule[0].column()
        for condition in rule[1:]:
            met = met & condition.column()
        out = F.when(met, F.lit(k)).otherwise(out)
    return out


def fit_rules(stats: DataFrame, labels: DataFrame) -> list[Rule]:
    """Learns rules for documents labelled ``quality`` 0 from their statistics."""
    rows = stats.join(F.broadcast(training_rows(labels, "quality")), "doc_id").select(
        *[c.cast("double").alias(name) for name, c in ratios().items()], "label"
    )
    sample = rows.toPandas()
    return learn_rules({c: sample[c].to_numpy() for c in ratios()}, sample["label"].to_numpy() == 0)


def quality_rules(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Base checks and the learned decision list for every document.

    ``base_failed`` marks texts under 20 words or with over 30 % of their words in repeated
    8-word windows; ``kept`` is false for those and for texts that meet a learned rule, whose
    number is in ``rule`` and whose conditions are in ``rule_text``. Null and empty texts have no
    words and fail the base check; without usable labels only the base check decides.
    """
    stats = written(text_stats(docs), "text-stats")
    rules = fit_rules(stats, labels)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    text = F.array(*[F.lit(" and ".join(map(str, r))) for r in rules]) if rules else F.array(F.lit(None).cast("string"))
    return (
        stats.withColumn("base_failed", failed)
        .withColumn("rule", rule_number(rules))
        .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "base_failed", "kept", "rule", F.get(text, F.col("rule") - 1).alias("rule_text"),
        )
    )
