"""A small rule engine expressed as Spark projections.

A rule is a named condition with assignments. Rules are grouped into stages: every
rule of a stage sees the stage's input row, all matching rules fire, and when two
rules write the same column the later one wins. Each stage sees the output of the
stage before, so rules that derive a value for other rules to test go in an earlier
stage. Each stage is one ``withColumns`` projection, so a rule set compiles into a
handful of projections that Catalyst fuses with the scan and the sink: no shuffle,
no Python worker, and the same code runs on batch and streaming frames.

Rules never look across rows. A NULL condition does not match.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

TRACE_COL = "fired"
LOG_COL = "change_log"


def _cond(c: Column | str) -> Column:
    return F.expr(c) if isinstance(c, str) else c


def _value(v: Any) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


@dataclass(frozen=True)
class Rule:
    """``when`` is a Column or Spark SQL text; ``then`` maps column names to new values.

    Values are Columns or plain literals. ``group`` names the agenda group the rule
    belongs to, for :func:`select_groups`.
    """

    name: str
    when: Column | str
    then: Mapping[str, Any] = field(default_factory=dict)
    group: str | None = None


Stage = Sequence[Rule]


def _as_stages(stages: Stage | Sequence[Stage]) -> list[list[Rule]]:
    stages = list(stages)
    if stages and isinstance(stages[0], Rule):
        return [list(stages)]
    return [list(s) for s in stages]


def validate_rules(df: DataFrame, stages: Stage | Sequence[Stage]) -> None:
    """Raise, naming the rule, if a condition or value cannot be resolved on ``df``.

    Runs on the driver against the schema only, before any job starts.
    """
    probe = df.limit(0)
    for stage in _as_stages(stages):
        for rule in stage:
            try:
                cols = [_cond(rule.when).alias("c")]
                cols += [_value(v).alias(f"v{i}") for i, v in enumerate(rule.then.values())]
                probe.select(*cols).schema
            except Exception as exc:
                raise ValueError(f"rule {rule.name!r} is invalid: {exc}") from exc
            probe = probe.withColumns({k: _value(v) for k, v in rule.then.items()})


def declare_columns(df: DataFrame, columns: Mapping[str, DataType | str]) -> DataFrame:
    """Add typed NULL columns for derived values that rules fill; existing names are kept.

    Names match case-insensitively, as Spark resolves them.
    """
    have = {c.lower() for c in df.columns}
    missing = {k: F.lit(None).cast(t) for k, t in columns.items() if k.lower() not in have}
    return df.withColumns(missing) if missing else df


def apply_rules(
    df: DataFrame,
    stages: Stage | Sequence[Stage],
    *,
    trace: str | None = None,
    change_log: str | None = None,
    guards: Mapping[str, Callable[[Column], Column]] | None = None,
    error_col: str = "error",
    on_error: str = "keep",
) -> DataFrame:
    """Apply rule stages to every row.

    ``trace`` names an array column listing fired rules in firing order.
    ``change_log`` names an array of ``struct(rule, event, column_name, old_value,
    new_value)`` facts, one per assignment, in firing order.
    ``guards`` maps a column to a predicate its new value must satisfy. A firing
    rule whose assignment breaks a guard fails the row: later rules do not fire,
    the row keeps its input values, and ``error_col`` names the first failing
    rule. ``on_error`` is ``keep`` (the default), ``drop`` or ``fail``.
    """
    stages = _as_stages(stages)
    validate_rules(df, stages)
    guards = dict(guards or {})
    targets = list(dict.fromkeys(k for s in stages for r in s for k in r.then))
    out = df
    if guards:
        out = out.withColumns({f"__in_{c}": F.col(c) for c in targets})
        out = out.withColumn(error_col, F.lit(None).cast("string"))
    if trace:
        out = out.withColumn(trace, F.array().cast("array<string>"))
    if change_log:
        out = out.withColumn(
            change_log,
            F.array().cast(
                "array<struct<rule:string,event:string,column_name:string,old_value:string,new_value:string>>"
            ),
        )
    for stage in stages:
        live = F.col(error_col).isNull() if guards else F.lit(True)
        conds = [F.coalesce(_cond(r.when), F.lit(False)) & live for r in stage]
        cols: dict[str, Column] = {}
        stage_targets = list(dict.fromkeys(k for r in stage for k in r.then))
        for target in stage_targets:
            expr = F.col(target)
            for rule, cond in zip(stage, conds):
                if target in rule.then:
                    expr = F.when(cond, _value(rule.then[target])).otherwise(expr)
            cols[target] = expr
        if guards:
            err = F.col(error_col)
            for rule, cond in reversed(list(zip(stage, conds))):
                bad = [~F.coalesce(guards[t](_value(v)), F.lit(False)) for t, v in rule.then.items() if t in guards]
                if bad:
                    broken = bad[0]
                    for b in bad[1:]:
                        broken = broken | b
                    err = F.when(cond & broken, F.lit(rule.name)).otherwise(err)
            cols[error_col] = err
        if trace:
            fired = F.array_compact(F.array(*[F.when(c, F.lit(r.name)) for r, c in zip(stage, conds)]))
            cols[trace] = F.concat(F.col(trace), fired)
        if change_log:
            facts = [
                F.when(
                    c,
                    F.struct(
                        F.lit(r.name).alias("rule"),
                        # An insert fills an empty column; an update replaces a value.
                        F.when(F.col(t).isNull(), F.lit("insert")).otherwise(F.lit("update")).alias("event"),
                        F.lit(t).alias("column_name"),
                        F.col(t).cast("string").alias("old_value"),
                        _value(v).cast("string").alias("new_value"),
                    ),
                )
                for r, c in zip(stage, conds)
                for t, v in r.then.items()
            ]
            if facts:
                cols[change_log] = F.concat(F.col(change_log), F.array_compact(F.array(*facts)))
        out = out.withColumns(cols)
    if guards:
        ok = F.col(error_col).isNull()
        out = out.withColumns({c: F.when(ok, F.col(c)).otherwise(F.col(f"__in_{c}")) for c in targets})
        out = out.drop(*[f"__in_{c}" for c in targets])
        if on_error == "drop":
            out = out.where(ok).drop(error_col)
        elif on_error == "fail":
            out = out.withColumn(
                error_col,
                F.when(ok, F.col(error_col)).otherwise(
                    F.raise_error(F.concat(F.lit("rule failed: "), F.col(error_col)))
                ),
            )
        elif on_error != "keep":
            raise ValueError(f"on_error must be keep, drop or fail, not {on_error!r}")
    return out


def select_groups(rules: Iterable[Rule], order: Sequence[str]) -> list[list[Rule]]:
    """Stages from named rule groups, one stage per group, in the configured order."""
    rules = list(rules)
    known = {r.group for r in rules}
    unknown = [g for g in order if g not in known]
    if unknown:
        raise ValueError(f"unknown rule groups: {unknown}")
    return [[r for r in rules if r.group == g] for g in order]


def explode_change_log(df: DataFrame, keys: Sequence[str], change_log: str = LOG_COL) -> DataFrame:
    """One row per logged fact: the keys, ``seq`` (1-based firing position) and the fact."""
    return df.select(*keys, F.posexplode(change_log).alias("pos", "fact")).select(
        *keys,
        (F.col("pos") + 1).cast("int").alias("seq"),
        F.col("fact.rule").alias("rule"),
        F.col("fact.event").alias("event"),
        F.col("fact.column_name").alias("column_name"),
        F.col("fact.new_value").alias("new_value"),
    )


def fire_totals(df: DataFrame, rule_names: Sequence[str], trace: str = TRACE_COL) -> DataFrame:
    """How many rows each rule fired on, with zero for rules that never fired.

    Each task counts every rule in one pass (one partial aggregate row per task),
    so a hot rule never concentrates rows in one place.
    """
    counts = df.agg(
        *[F.sum(F.array_contains(trace, n).cast("long")).alias(f"r{i}") for i, n in enumerate(rule_names)]
    )
    pairs = F.array(
        *[F.struct(F.lit(n).alias("rule"), F.coalesce(F.col(f"r{i}"), F.lit(0)).alias("fired")) for i, n in enumerate(rule_names)]
    )
    return counts.select(F.inline(pairs))


@dataclass(frozen=True)
class StepRule:
    """A rule for :func:`repeat_rules`: functions of the current state struct."""

    name: str
    when: Callable[[Column], Column]
    then: Mapping[str, Callable[[Column], Column]]


def repeat_rules(
    df: DataFrame,
    rules: Sequence[StepRule],
    state: Mapping[str, Column],
    max_steps: int,
    *,
    prefix: str = "",
) -> DataFrame:
    """Re-fire rules on the changed row until none matches or ``max_steps`` is reached.

    Each step fires only the first matching rule, in declared order. ``state`` maps
    field names to their starting values. The loop is one higher-order ``aggregate``
    over ``sequence(1, max_steps)``, so the plan does not grow with the step limit.
    Adds the final state fields (with ``prefix``), ``steps`` and ``converged``.
    """
    if max_steps < 0:
        raise ValueError("max_steps must be >= 0")
    names = list(state)
    init = F.struct(
        *[state[n].alias(n) for n in names],
        F.lit(0).alias("steps"),
        F.lit(False).alias("done"),
    )

    def matches(s: Column) -> list[Column]:
        return [F.coalesce(r.when(s), F.lit(False)) for r in rules]

    def step(acc: Column, _i: Column) -> Column:
        m = matches(acc)
        live = ~acc["done"]
        any_m = m[0]
        for x in m[1:]:
            any_m = any_m | x
        fields = []
        for n in names:
            expr = None
            for r, c in zip(rules, m):
                if n in r.then:
                    expr = (F.when(c, r.then[n](acc)) if expr is None else expr.when(c, r.then[n](acc)))
            new = acc[n] if expr is None else expr.otherwise(acc[n])
            fields.append(F.when(live, new).otherwise(acc[n]).alias(n))
        return F.struct(
            *fields,
            (acc["steps"] + F.when(live & any_m, 1).otherwise(0)).alias("steps"),
            (acc["done"] | ~any_m).alias("done"),
        )

    steps = F.sequence(F.lit(1), F.lit(max_steps)) if max_steps > 0 else F.array().cast("array<int>")
    out = df.withColumn("__rs", F.aggregate(steps, init, step))
    final = F.col("__rs")
    m = matches(final)
    none_match = ~m[0]
    for x in m[1:]:
        none_match = none_match & ~x
    return out.withColumns(
        {
            **{f"{prefix}{n}": final[n] for n in names},
            "steps": final["steps"],
            "converged": final["done"] | none_match,
        }
    ).drop("__rs")


def split_valid(df: DataFrame, valid: Column | str) -> tuple[DataFrame, DataFrame]:
    """Route rows by a predicate; a NULL predicate counts as invalid, so every row lands once."""
    ok = F.coalesce(_cond(valid), F.lit(False))
    return df.where(ok), df.where(~ok)


def conform_to(df: DataFrame, schema: StructType) -> DataFrame:
    """Add missing declared columns as typed NULLs, then project onto ``schema`` in its order."""
    df = declare_columns(df, {f.name: f.dataType for f in schema.fields})
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
