"""Keyword rule tables and the compiler that turns them into Column expressions.

Each table is an ordered list of ``(label, keywords)``. A value matches a row
when its lower-cased text contains one of the keywords as a substring; the
first matching row wins, otherwise the default label applies. Substring
matching inside words is intended ("ice cream" is dairy because "cream" is
listed under dairy before "ice cream" under frozen).

The rule compiler folds a table into one ``CASE WHEN`` expression, so
classification runs inside whole-stage code generation with no join and no
Python.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Enhanced-layer item classes, in priority order, with their keywords.
ITEM_CLASSES: list[tuple[str, list[str]]] = [
    ("produce", ["banana", "apple", "orange", "lettuce", "tomato", "onion", "potato", "carrot", "broccoli", "spinach"]),
    ("dairy", ["milk", "cheese", "yogurt", "butter", "cream", "eggs"]),
    ("meat", ["chicken", "beef", "pork", "fish", "salmon", "turkey", "bacon"]),
    ("bakery", ["bread", "bagel", "muffin", "croissant", "cake", "cookie"]),
    ("beverages", ["water", "soda", "juice", "coffee", "tea", "beer", "wine"]),
    ("pantry", ["rice", "pasta", "cereal", "beans", "oil", "sauce", "spice"]),
    ("frozen", ["frozen", "ice cream", "pizza"]),
    ("snacks", ["chips", "crackers", "nuts", "candy", "chocolate"]),
]
ITEM_CLASS_DEFAULT = "other"

# Item classes that count as healthy; every other class is neutral.
HEALTHY_CLASSES = ["produce", "dairy"]

# Seeded core category name for each enhanced item class.
CLASS_TO_CATEGORY_NAME: dict[str, str] = {
    "produce": "Produce",
    "dairy": "Dairy & Eggs",
    "meat": "Meat & Seafood",
    "bakery": "Bakery",
    "beverages": "Beverages",
    "pantry": "Pantry",
    "frozen": "Frozen Foods",
    "snacks": "Snacks",
    "other": "Other",
}

# Store chains recognised in the enhanced layer: pattern, chain name, store type, price range.
CHAIN_RULES: list[tuple[str, str, str, str]] = [
    ("trader joe", "Trader Joe's", "grocery", "mid-range"),
    ("whole foods", "Whole Foods Market", "grocery", "premium"),
    ("walmart", "Walmart", "department", "budget"),
    ("target", "Target", "department", "mid-range"),
    ("kroger", "Kroger", "grocery", "mid-range"),
    ("safeway", "Safeway", "grocery", "mid-range"),
]

# Flat-layer brand aliases: any of these substrings gives the canonical brand.
BRAND_ALIASES: list[tuple[str, list[str]]] = [
    ("Trader Joes", ["trader joes", "trader joe's", "traderjoes"]),
]

# Flat-layer item type codes, in priority order.
TYPE_CODES: list[tuple[str, list[str]]] = [
    ("PROD", ["produce", "fruit", "vegetable", "apple", "banana", "berries", "broccoli", "spinach", "onion"]),
    ("DAIRY", ["milk", "yogurt", "cheese", "dairy"]),
    ("BAKERY", ["bread", "bakery"]),
    ("MEAT", ["meat", "beef", "chicken", "fish"]),
    ("PANTRY", ["beans", "oil", "pasta", "rice"]),
    ("FEE", ["bottle", "deposit", "fee"]),
]
TYPE_CODE_DEFAULT = "MISC"

# Flat-layer item categories, in priority order.
FLAT_CATEGORIES: list[tuple[str, list[str]]] = [
    ("produce", ["apple", "berries", "broccoli", "spinach", "onion", "potato", "lime", "avocado", "cauliflower"]),
    ("dairy", ["milk"]),
    ("pantry", ["beans", "oil"]),
    ("prepared_food", ["sushi", "wrap", "curry"]),
]
FLAT_CATEGORY_DEFAULT = "other"


def _any_contains(text: Column, keywords: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [text.contains(k) for k in keywords])


def first_match(text: Column, rules: list[tuple[str, list[str]]], default: str | None) -> Column:
    """Label of the first rule whose keyword is a substring of ``text`` (already lower-cased)."""
    expr = None
    for label, keywords in rules:
        cond = F.coalesce(_any_contains(text, keywords), F.lit(False))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def item_class(name: Column) -> Column:
    """Enhanced keyword class of an item name."""
    return first_match(F.lower(F.coalesce(name, F.lit(""))), ITEM_CLASSES, ITEM_CLASS_DEFAULT)


def nutrition_of(item_class_col: Column) -> Column:
    """'healthy' for produce and dairy, else 'neutral'."""
    return F.when(item_class_col.isin(*HEALTHY_CLASSES), F.lit("healthy")).otherwise(F.lit("neutral"))


def type_code(name: Column) -> Column:
    """Flat-layer item type code of an item name."""
    return first_match(F.lower(F.coalesce(name, F.lit(""))), TYPE_CODES, TYPE_CODE_DEFAULT)


def flat_category(name: Column) -> Column:
    """Flat-layer item category of an item name."""
    return first_match(F.lower(F.coalesce(name, F.lit(""))), FLAT_CATEGORIES, FLAT_CATEGORY_DEFAULT)


def chain_match(store_name_lower: Column, field: int) -> Column:
    """Field of the first matching chain rule (1 chain, 2 type, 3 price range), else NULL."""
    expr = None
    for rule in CHAIN_RULES:
        cond = F.coalesce(store_name_lower.contains(rule[0]), F.lit(False))
        expr = F.when(cond, F.lit(rule[field])) if expr is None else expr.when(cond, F.lit(rule[field]))
    return expr
