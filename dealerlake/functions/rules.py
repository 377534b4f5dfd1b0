"""Business classification rules as column expressions.

Each chain is a ``when`` cascade in which the first match wins.  Brand and
vehicle-state rules are data (small rule tables, loadable from CSV); a new
brand needs only new rule rows, which are folded into one expression so that
no join with the rule table is needed at all.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealerlake.functions.cleaning import col_of, flag_set, is_blank, strip_spaces


@dataclass(frozen=True)
class BrandRule:
    brand: str
    rule_type: str  # MACHINE or PART
    field: str  # Silver column the rule reads
    operator: str  # IN, EQ or LIKE
    value: str
    item_category: str


# Brand rules of the dealer's brand: parts by manufacturer code, machines by
# division prefix combined with the machinery material group.
DEFAULT_BRAND_RULES = (
    BrandRule("JD", "PART", "manufacturer", "IN", "0000100005", "PARTS"),
    BrandRule("JD", "PART", "manufacturer", "IN", "0000100157", "PARTS"),
    BrandRule("JD", "MACHINE", "division", "LIKE", "M%", "MACHINERY"),
    BrandRule("JD", "MACHINE", "material_group", "EQ", "0005", "MACHINERY"),
)

# Division code of a machine to its vehicle state: N new, U used.
DEFAULT_VEHICLE_STATES = {"M0": "N", "M1": "U", "M2": "N", "M3": "U", "M4": "N", "M5": "U"}

# Source field names used in the rule file, mapped to Silver material columns.
RULE_FIELD_TO_COLUMN = {"mfrnr": "manufacturer", "spart": "division", "matkl": "material_group"}


def _predicate(rule: BrandRule) -> Column:
    c = F.col(RULE_FIELD_TO_COLUMN.get(rule.field, rule.field))
    if rule.operator == "LIKE":
        return c.like(rule.value)
    return c == F.lit(rule.value)


def brand_rule_condition(rules: tuple[BrandRule, ...] | list[BrandRule]) -> list[tuple[str, str, str, Column]]:
    """Fold rule rows into one condition per (brand, rule type).

    Within a brand and rule type, rows on the same field are alternatives (OR)
    and different fields must all hold (AND).  Machine rules come before part
    rules, then brands in name order, so the first match wins.
    """
    grouped: dict[tuple[str, str], dict[str, list[BrandRule]]] = defaultdict(lambda: defaultdict(list))
    category: dict[tuple[str, str], str] = {}
    for r in rules:
        grouped[(r.brand, r.rule_type)][RULE_FIELD_TO_COLUMN.get(r.field, r.field)].append(r)
        category[(r.brand, r.rule_type)] = r.item_category
    order = sorted(grouped, key=lambda k: (0 if k[1] == "MACHINE" else 1, k[0]))
    out = []
    for key in order:
        cond = None
        for field_rules in grouped[key].values():
            alt = None
            for r in field_rules:
                p = _predicate(r)
                alt = p if alt is None else (alt | p)
            cond = alt if cond is None else (cond & alt)
        out.append((key[0], key[1], category[key], F.coalesce(cond, F.lit(False))))
    return out


def brand_and_category(rules=DEFAULT_BRAND_RULES) -> tuple[Column, Column]:
    """``brand`` and ``item_category`` columns; no match gives OTHER, OTHER."""
    brand = None
    cat = None
    for b, _, c, cond in brand_rule_condition(rules):
        brand = F.when(cond, F.lit(b)) if brand is None else brand.when(cond, F.lit(b))
        cat = F.when(cond, F.lit(c)) if cat is None else cat.when(cond, F.lit(c))
    if brand is None:
        return F.lit("OTHER"), F.lit("OTHER")
    return brand.otherwise(F.lit("OTHER")), cat.otherwise(F.lit("OTHER"))


def vehicle_state(division: str | Column, states: dict[str, str] = DEFAULT_VEHICLE_STATES) -> Column:
    """N or U from the machine's division code; any other division gives ''."""
    mapping = F.create_map(*[F.lit(x) for kv in sorted(states.items()) for x in kv])
    return F.coalesce(F.element_at(mapping, col_of(division)), F.lit(""))


def invoice_type(vbtyp: str | Column) -> Column:
    """'0' credit for categories O and N, otherwise '1' debit (NULL included)."""
    return F.when(strip_spaces(vbtyp).isin("O", "N"), F.lit("0")).otherwise(F.lit("1"))


def invoice_status(fksto: str | Column, sfakn: str | Column, rfbsk: str | Column) -> Column:
    """'0' cancelled, '2' completed, everything else '1' pending.

    A blank status is completed while NULL is pending, so blank and NULL must
    not be folded together here.
    """
    cancelled = flag_set(fksto) | ~is_blank(sfakn)
    completed = strip_spaces(rfbsk).isin("C", "")
    return F.when(cancelled, F.lit("0")).when(completed, F.lit("2")).otherwise(F.lit("1"))


def order_item_status(abgru: str | Column, billed: str | Column) -> Column:
    """'2' rejected, else '1' billed, else '0' open."""
    return F.when(~is_blank(abgru), F.lit("2")).when(col_of(billed), F.lit("1")).otherwise(F.lit("0"))


def receivable_flags(clearing_doc: str | Column, due_date: str | Column, as_of: date) -> tuple[Column, Column, Column]:
    """``is_cleared``, ``is_overdue`` and status Liquidado, Atrasado or Aberto.

    Due strictly before ``as_of`` is overdue; due on ``as_of`` is still open,
    and a NULL due date is never overdue.
    """
    cleared = ~is_blank(clearing_doc)
    overdue = ~cleared & F.coalesce(col_of(due_date) < F.lit(as_of), F.lit(False))
    status = F.when(cleared, F.lit("Liquidado")).when(overdue, F.lit("Atrasado")).otherwise(F.lit("Aberto"))
    return cleared, overdue, status
