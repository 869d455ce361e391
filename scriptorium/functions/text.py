"""Column expressions for catalogue text: names, shelfmarks, dates and measures.

All of them are built from native Spark SQL functions so they run inside
whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scriptorium.functions.lists import as_int, col_of, strip

# Storage routes of image folders: the first language token found in a folder
# name picks the route, in this order. Folders with none of them are skipped.
ROUTES = (("ara", "ara"), ("syr", "syr"), ("gre", "grk"))
# A folder name containing this token is a new-finds folder; its route gets the suffix.
NEW_FINDS = "nf"

# Page titles that show the outside of a book; they are not paged.
NON_PAGED_TITLES = ("Spine", "Fore edge", "Head", "Tail")


def normalize_whitespace(c: Column | str) -> Column:
    """Collapse each run of Unicode whitespace (and U+001C-U+001F) to one space, then trim."""
    collapsed = F.regexp_replace(col_of(c), r"(?U)[\s\x{1c}-\x{1f}]+", " ")
    return F.regexp_replace(collapsed, r"^ | $", "")


def folder_to_shelfmark(folder: Column | str) -> Column:
    """Derive a shelfmark from an image folder name.

    ``arabic_nf_0008`` becomes ``Arabic NF 8``: split on ``_``, strip leading
    zeros of every token (all zeros leave ``0``), capitalise the first token,
    upper-case the rest and join with spaces.
    """
    tokens = F.split(strip(folder), "_", -1)

    def shape(tok: Column, i: Column) -> Column:
        t = F.regexp_replace(tok, r"^0+(?=.)", "")
        first = F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30)))
        return F.when(i == 0, first).otherwise(F.upper(t))

    return F.array_join(F.transform(tokens, shape), " ")


def route_of(folder: Column | str) -> Column:
    """Storage route of a folder name, or null when it has no language token."""
    f = col_of(folder)
    base = None
    for token, route in ROUTES:
        base = F.when(f.contains(token), F.lit(route)) if base is None else base.when(
            f.contains(token), F.lit(route)
        )
    return F.when(
        base.isNotNull(),
        F.concat(base, F.when(f.contains(NEW_FINDS), F.lit(NEW_FINDS)).otherwise(F.lit(""))),
    )


def name_token(name: Column | str, n: int) -> Column:
    """The n-th (1-based) ``_``-separated token of a file name, null when missing."""
    return F.get(F.split(col_of(name), "_", -1), n - 1)


def page_range(name: Column | str) -> Column:
    """IIIF range of a slide image from the fourth token of its file name."""
    code = name_token(name, 4)
    stem = F.substring_index(name_token(name, 5), ".", 1)
    return (
        F.when(code.isin("a", "b"), F.lit("Front matter"))
        .when(code == "f", F.lit("Text"))
        .when(code == "y", F.lit("Back matter"))
        .when((code == "z") & (F.coalesce(stem, F.lit("")) == "1"), F.lit("Back matter"))
        .otherwise(F.lit(""))
    )


def strip_folio_zeros(title: Column | str) -> Column:
    """After each ``f.`` and its spaces, drop everything before the first digit 1-9."""
    return F.regexp_replace(col_of(title), r"f\.( *)[^1-9]*?(?=[1-9])", "f.$1")


def ordinal_century(year: Column) -> Column:
    """``floor(year / 100) + 1`` with its English ordinal suffix and `` c.``."""
    n = F.floor(year / F.lit(100)) + F.lit(1)
    last2 = F.pmod(n, F.lit(100))
    last = F.pmod(n, F.lit(10))
    suffix = (
        F.when(last2.between(11, 13), F.lit("th"))
        .when(last == 1, F.lit("st"))
        .when(last == 2, F.lit("nd"))
        .when(last == 3, F.lit("rd"))
        .otherwise(F.lit("th"))
    )
    return F.concat(n.cast("string"), suffix, F.lit(" c."))


def pad_year(part: Column) -> Column:
    """Left-pad the digits of a year to at least four, keeping a leading minus sign; an empty part is null."""
    neg = part.startswith("-")
    digits = F.when(neg, F.substring(part, 2, 1 << 30)).otherwise(part)
    padded = F.when(F.length(digits) < 4, F.lpad(digits, 4, "0")).otherwise(digits)
    return F.when(part != "", F.concat(F.when(neg, F.lit("-")).otherwise(F.lit("")), padded))


def iso_bounds(iso: Column) -> tuple[Column, Column]:
    """Split ``a/b`` into padded not-before and not-after values (``b`` may be absent)."""
    has_slash = iso.contains("/")
    before = F.substring_index(iso, "/", 1)
    after = F.when(has_slash, F.regexp_extract(iso, r"^[^/]*/(.*)$", 1))
    return pad_year(before), pad_year(after)



def thickness_text(c: Column | str) -> Column:
    """A number printed with at least one decimal (``45`` gives ``45.0``); blank or bad is ``0.0``."""
    t = strip(c)
    num = F.when(t.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), t.try_cast("double"))
    return F.coalesce(num, F.lit(0.0)).cast("string")


def measure_int(c: Column | str) -> Column:
    """An integer measure read from text; blank or non-numeric counts as 0."""
    return F.coalesce(as_int(c), F.lit(0))


def normalize_language_list(c: Column | str) -> Column:
    """Rewrite list, tuple or slash-separated language text as one ``;``-separated list."""
    x = F.regexp_replace(col_of(c), r"[()\[\]'\"]", "")
    x = F.replace(x, F.lit(", "), F.lit(";"))
    x = F.replace(x, F.lit(" / "), F.lit(";"))
    return F.regexp_replace(x, r"[,;]$", "")



def parse_one_json(text: Column | str) -> Column:
    """The JSON value that a text consists of, as a variant; null when anything else stands before or behind it.

    The text is parsed as the first item of a list whose second is a digest of
    it, which nothing in the text can imitate: a stray bracket ends the list early.
    """
    text = col_of(text)
    mark = F.sha2(text.cast("binary"), 256)
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')))
    return F.when(F.try_variant_get(listed, "$[1]", "string") == mark, F.try_variant_get(listed, "$[0]", "variant"))
