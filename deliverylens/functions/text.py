"""Text normalisation: keys, e-mails and person names."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from deliverylens import config


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ticket_key_in(text: Column | str) -> Column:
    """First issue key in free text, null when there is none."""
    return F.nullif(F.regexp_extract(_c(text), config.TICKET_KEY_PATTERN, 1), F.lit(""))


def project_of_key(key: Column | str) -> Column:
    """Leading run of upper-case letters of an issue key ('MOB2-7' -> 'MOB')."""
    return F.nullif(F.regexp_extract(_c(key), "^([A-Z]+)", 1), F.lit(""))


def norm_email(c: Column | str) -> Column:
    """Quotes removed, trimmed, lower-cased."""
    return F.lower(F.trim(F.replace(_c(c), F.lit('"'), F.lit(""))))


def email_is_valid(e: Column) -> Column:
    """A normalised e-mail usable as an identity.

    Non-empty, not the placeholder, ASCII only, none of < > ? or the replacement
    character, has '@' and a '.' in the domain after the last '@'.
    """
    domain = F.substring_index(e, "@", -1)
    return (
        e.isNotNull() & (e != F.lit("")) & (e != F.lit(config.DEFAULT_ASSIGNEE_EMAIL))
        & e.rlike("^[\\x00-\\x7F]*$") & ~e.rlike("[<>?\\x{FFFD}]")
        & e.contains("@") & domain.contains(".") & (F.instr(e, "@") > 0)
    )


def email_domain(e: Column) -> Column:
    return F.substring_index(e, "@", -1)


def local_part(e: Column) -> Column:
    return F.regexp_extract(e, "^([^@]+)@", 1)


def display_name_from_email(e: Column) -> Column:
    """'jean.dupont@x' -> 'Jean Dupont'."""
    return F.initcap(F.regexp_replace(F.substring_index(e, "@", 1), "[._]", " "))


def _accent_table() -> tuple[str, str]:
    """Latin, Greek and Cyrillic letters with diacritics mapped to their base letter by
    Unicode decomposition."""
    src, dst = [], []
    for code in (*range(0x00C0, 0x0530), *range(0x1E00, 0x2000)):
        ch = chr(code)
        base = "".join(x for x in unicodedata.normalize("NFD", ch)
                       if not unicodedata.combining(x))
        if base != ch and len(base) == 1:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


_ACCENTS_FROM, _ACCENTS_TO = _accent_table()


def fold_accents(c: Column) -> Column:
    """Drop diacritics, whether part of a letter or typed as separate marks."""
    return F.regexp_replace(F.translate(c, _ACCENTS_FROM, _ACCENTS_TO), r"\p{M}", "")


def canon_name(c: Column | str) -> Column:
    """Order-free person key: accents dropped, lower case, '._-' as blanks,
    words sorted and joined by one blank ('LAST First' == 'First Last')."""
    t = F.lower(fold_accents(_c(c)))
    t = F.trim(F.regexp_replace(F.regexp_replace(t, "[._-]", " "), "\\s+", " "))
    words = F.filter(F.split(t, " "), lambda w: w != F.lit(""))
    return F.nullif(F.array_join(F.array_sort(words), " "), F.lit(""))


def first_line(c: Column | str) -> Column:
    """First line of a multi-line value, trimmed; null when blank."""
    return F.nullif(F.trim(F.substring_index(_c(c), "\n", 1)), F.lit(""))


def domain_department(e: Column) -> Column:
    """Department named by the e-mail domain, 'Externe' otherwise."""
    d = email_domain(e)
    expr = F.lit(config.EXTERNAL_DEPARTMENT)
    for dom, dept in reversed(list(config.DOMAIN_DEPARTMENTS.items())):
        expr = F.when(d == F.lit(dom), F.lit(dept)).otherwise(expr)
    return expr


def domain_rank(e: Column) -> Column:
    d = email_domain(e)
    expr = F.lit(len(config.DOMAIN_RANK) + 1)
    for i, dom in reversed(list(enumerate(config.DOMAIN_RANK, start=1))):
        expr = F.when(d == F.lit(dom), F.lit(i)).otherwise(expr)
    return expr


def type_norm(issue_type: Column | str) -> Column:
    """Five issue-type classes: Task, Bug, Story, Epic, Autre."""
    t = _c(issue_type)
    return (F.when(t.isin("Task", "Tâche", "Sous-tâche"), F.lit("Task"))
            .when(t.isin("Bug", "Story", "Epic"), t)
            .otherwise(F.lit("Autre")))
