"""Calendar dates held as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def iso_day(text: Column) -> Column:
    """The date of a ``yyyy-MM-dd`` text naming a real calendar day, else null.

    Other spellings (``yyyy/MM/dd``, ``dd.MM.yyyy``), empty text and impossible
    days such as ``2023-02-30`` give null.
    """
    return F.when(text.rlike(ISO_DAY), F.try_to_date(text, "yyyy-MM-dd"))


def month_start(day: Column) -> Column:
    """First day of the month of ``day``."""
    return F.trunc(day, "month")


def spelled_day(text: Column) -> Column:
    """The date of a text in one of the forms ``yyyy-MM-dd``, ``yyyy/MM/dd`` and ``dd.MM.yyyy``, else null."""
    day = (F.when(text.rlike(ISO_DAY), F.try_to_date(text, "yyyy-MM-dd"))
           .when(text.rlike(r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$"), F.try_to_date(text, "yyyy/MM/dd"))
           .when(text.rlike(r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}$"), F.try_to_date(text, "dd.MM.yyyy")))
    return F.when(F.year(day) >= 1, day)
