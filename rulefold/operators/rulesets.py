"""The business rule sets: age bands, age arithmetic, person validation and traffic decisions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rulefold.operators.rules import Rule, StepRule

# Age band labels, youngest first.
INFANT, CHILD, ADULT, SENIOR, SUPER_SENIOR = "INFANT", "CHILD", "ADULT", "SENIOR", "SUPER SENIOR"


def age_bands(age: str = "age", label: str = "classification", group: str = "general") -> list[Rule]:
    """Four bands: below 5 infant (negative ages too), 5-17 child, 18-59 adult, 60 and over senior."""
    a = F.col(age)
    return [
        Rule("Infant", a < 5, {label: INFANT}, group),
        Rule("Child", (a >= 5) & (a < 18), {label: CHILD}, group),
        Rule("Adult", (a >= 18) & (a < 60), {label: ADULT}, group),
        Rule("Senior", a >= 60, {label: SENIOR}, group),
    ]


def senior_bands(age: str = "age", label: str = "classification", group: str = "senior") -> list[Rule]:
    """The senior rule set: 60-74 senior, 75 and over super senior."""
    a = F.col(age)
    return [
        Rule("Senior", (a >= 60) & (a < 75), {label: SENIOR}, group),
        Rule("Super senior", a >= 75, {label: SUPER_SENIOR}, group),
    ]


def five_bands(age: str = "age", label: str = "classification") -> list[Rule]:
    """The general and senior sets composed in one stage; the senior rules, declared later, win."""
    return age_bands(age, label) + senior_bands(age, label)


def senior_relabel(age: str = "age", label: str = "classification", group: str = "senior") -> list[Rule]:
    """Relabel rows already classified senior once they are 75 or older."""
    return [Rule("Super senior", (F.col(label) == SENIOR) & (F.col(age) >= 75), {label: SUPER_SENIOR}, group)]


# Age arithmetic rules in declared order: (name, minimum age, years added).
AGE_INCREMENTS = [("Adult Rule", 18, 6), ("Senior Rule", 60, 12), ("always Rule", 0, 12)]


def age_increment_stages(age: str = "age") -> list[list[Rule]]:
    """Each rule once, in order; a later rule tests the age the earlier ones left."""
    return [[Rule(name, F.col(age) >= low, {age: F.col(age) + F.lit(add)})] for name, low, add in AGE_INCREMENTS]


def age_increment_step_rules(age: str = "age") -> list[StepRule]:
    """The same rules for repeated firing, as functions of the state struct."""
    return [
        StepRule(name, (lambda s, low=low: s[age] >= low), {age: (lambda s, add=add: s[age] + F.lit(add))})
        for name, low, add in AGE_INCREMENTS
    ]


def int_range_guard(v: Column) -> Column:
    """An age must stay within 0 and the 32-bit maximum."""
    return (v >= 0) & (v <= 2147483647)


# Person validation: (rule name, SQL condition, error type, error message).
PERSON_CHECKS = [
    ("age missing", "age IS NULL", "MISSING", "age is missing"),
    ("age negative", "age < 0", "RANGE", "age cannot be negative"),
]


def person_validation() -> list[Rule]:
    """Rules that fill ``error_type`` and ``error_message``; the checks exclude each other."""
    return [
        Rule(name, cond, {"error_type": etype, "error_message": msg}, "validation")
        for name, cond, etype, msg in PERSON_CHECKS
    ]


# Traffic decision rule names, as reported in traces and totals.
GREEN = "traffic light green"
RED = "traffic light red"
YELLOW_CRAZY = "traffic light yellow and driving crazy"
YELLOW_SANE = "traffic light yellow and driving sane"
CITY_CRAZY = "city is crazy"
CITY_SANE = "city is not crazy"
TRAFFIC_RULE_NAMES = [GREEN, RED, YELLOW_CRAZY, YELLOW_SANE, CITY_CRAZY, CITY_SANE]

# The city whose drivers are crazy.
CRAZY_CITY_ID = 0


def traffic_stages(
    light: Column | str = "light",
    cid: Column | str = "cid",
    derived_style: str = "city_style",
    action: str = "action",
) -> list[list[Rule]]:
    """Two stages: light rules and the city style, then the yellow rules that need that style.

    Light comparisons are exact and case-sensitive. A NULL city derives no style.
    """
    light = F.col(light) if isinstance(light, str) else light
    cid = F.col(cid) if isinstance(cid, str) else cid
    style = F.col(derived_style)
    return [
        [
            Rule(GREEN, light == "green", {action: "proceed"}),
            Rule(RED, light == "red", {action: "stop"}),
            Rule(CITY_CRAZY, cid == CRAZY_CITY_ID, {derived_style: "crazy"}),
            Rule(CITY_SANE, cid.isNotNull() & (cid != CRAZY_CITY_ID), {derived_style: "sane"}),
        ],
        [
            Rule(YELLOW_CRAZY, (light == "yellow") & (style == "crazy"), {action: "accelerate"}),
            Rule(YELLOW_SANE, (light == "yellow") & (style == "sane"), {action: "stop"}),
        ],
    ]


def decide_action(light: Column | str, cid: Column | str | int) -> Column:
    """The traffic decision as a single column expression, for use inside any projection.

    Arguments are columns or constants; with a constant city the optimizer folds the
    style test away.
    """
    light = F.col(light) if isinstance(light, str) else light
    cid = F.lit(cid) if isinstance(cid, int) else (F.col(cid) if isinstance(cid, str) else cid)
    style = F.when(cid == CRAZY_CITY_ID, "crazy").when(cid.isNotNull(), "sane")
    return (
        F.when(light == "green", "proceed")
        .when(light == "red", "stop")
        .when((light == "yellow") & (style == "crazy"), "accelerate")
        .when((light == "yellow") & (style == "sane"), "stop")
    )
