"""Column expressions for reproducible synthetic marketplace data.

Every value derives from a hash of (seed, column tag, row number), so a row's
values do not depend on partitioning or on which task computes them, and each
column gets its own tag so columns are independent.  The hash is the first 15
hex digits of MD5 of ``"<seed>:<tag>:<row>"`` read as an integer; DuckDB and
other engines can compute the same value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gigledger.functions.dates import as_of_col


def _text(c) -> Column:
    return c if isinstance(c, Column) else F.lit(c)


def digest(row: Column, tag: str, seed: int) -> Column:
    return F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(tag), row.cast("string")))


def row_hash(row: Column, tag: str, seed: int) -> Column:
    """A non-negative 60-bit integer hash of (seed, tag, row)."""
    return F.conv(F.substring(digest(row, tag, seed), 1, 15), 16, 10).cast("long")


def uuid_key(row: Column, tag: str, seed: int) -> Column:
    """A lower-case version-4-shaped UUID: digit 13 is 4, digit 17 is 8, 9, a or b."""
    d = digest(row, tag, seed)
    variant = F.substring(F.lit("89ab"), (F.conv(F.substring(d, 17, 1), 16, 10).cast("int") % 4) + 1, 1)
    return F.concat(
        F.substring(d, 1, 8), F.lit("-"), F.substring(d, 9, 4), F.lit("-4"), F.substring(d, 14, 3),
        F.lit("-"), variant, F.substring(d, 18, 3), F.lit("-"), F.substring(d, 21, 12))


def uniform_money(h: Column, lo: str, hi: str) -> Column:
    """A whole number of cents in [lo, hi], each equally likely, as decimal(10,2)."""
    lo_c = int(round(float(lo) * 100))
    hi_c = int(round(float(hi) * 100))
    cents = F.lit(lo_c) + F.pmod(h, F.lit(hi_c - lo_c + 1))
    return (cents.cast("decimal(20,0)") / F.lit(100)).cast("decimal(10,2)")


def uniform_date(h: Column, as_of=None, days: int = 1095) -> Column:
    """A date from ``as_of`` minus ``days`` to ``as_of``, both included, each equally likely."""
    return F.date_sub(as_of_col(as_of), F.pmod(h, F.lit(days + 1)).cast("int"))


def choice(h: Column, values) -> Column:
    """A uniform pick from a short list of values."""
    values = list(values)
    return F.element_at(F.array(*[F.lit(v) for v in values]), (F.pmod(h, F.lit(len(values))) + 1).cast("int"))


# Invented word lists for names and phrases; small enough that values repeat.
COMPANY_STEMS = ("Arvel", "Bront", "Calder", "Dunmo", "Elvar", "Fintra", "Goran", "Hesk", "Istra",
                 "Jorvik", "Kalmo", "Lunet", "Morva", "Nexo", "Ostrel", "Pavra", "Quenta", "Rivel",
                 "Sorna", "Tavik", "Ulmer", "Vanta", "Wessk", "Yarro", "Zenta")
COMPANY_SUFFIXES = ("Labs", "Group", "Works", "Studio", "Partners", "Systems", "Co.", "Holdings")
COUNTRIES = ("Ukraine", "Poland", "Germany", "Estonia", "Portugal", "Canada", "Brazil", "Japan",
             "Kenya", "India", "Norway", "Chile")
FIRST_NAMES = ("Olena", "Taras", "Marta", "Ivan", "Sofia", "Petro", "Anna", "Lukas", "Mia", "Jonas",
               "Ines", "Tomas", "Lea", "Oskar", "Nina", "Marek", "Eva", "Pavlo", "Iris", "Karl")
LAST_NAMES = ("Koval", "Melnyk", "Bondar", "Shevchuk", "Novak", "Weber", "Lindqvist", "Moreau",
              "Silva", "Tanaka", "Okafor", "Fischer", "Horvat", "Berg", "Costa")
PHRASE_VERBS = ("build", "redesign", "migrate", "optimize", "automate", "launch", "audit", "scale")
PHRASE_ADJECTIVES = ("responsive", "scalable", "secure", "mobile", "data-driven", "modular", "cloud")
PHRASE_NOUNS = ("storefront", "dashboard", "landing page", "API", "brand kit", "newsletter",
                "pipeline", "booking app")
MAIL_DOMAINS = ("mail.test", "example.test", "inbox.test", "post.test")

KINDS = ("company", "country", "email", "person", "phrase")


def fake_text(row: Column, kind: str, seed: int) -> Column:
    """Invented text of one kind, cut to its column limit (50 for country, else 100)."""
    def pick(values, part):
        return choice(row_hash(row, f"{kind}.{part}", seed), values)

    if kind == "company":
        value = F.concat_ws(" ", pick(COMPANY_STEMS, "stem"), pick(COMPANY_SUFFIXES, "suffix"))
    elif kind == "country":
        value = pick(COUNTRIES, "name")
    elif kind == "email":
        local = F.concat(F.lower(pick(FIRST_NAMES, "first")), F.lit("."),
                         (F.pmod(row_hash(row, "email.n", seed), F.lit(10_000))).cast("string"))
        value = F.concat(local, F.lit("@"), pick(MAIL_DOMAINS, "domain"))
    elif kind == "person":
        value = F.concat_ws(" ", pick(FIRST_NAMES, "first"), pick(LAST_NAMES, "last"))
    elif kind == "phrase":
        value = F.concat_ws(" ", pick(PHRASE_VERBS, "verb"), pick(PHRASE_ADJECTIVES, "adj"),
                            pick(PHRASE_NOUNS, "noun"))
    else:
        raise ValueError(f"unknown text kind {kind!r}; expected one of {KINDS}")
    return F.substring(value, 1, 50 if kind == "country" else 100)
