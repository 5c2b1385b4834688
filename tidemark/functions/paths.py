"""Entity ids and extract dates taken from landed object paths.

Landed objects live at `raw/<feed>/<extract_date>/<entity>.json`.  The path is
the authority: the payload's own metadata is never consulted for the entity.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def path_segment(path: Column, from_end: int) -> Column:
    """The n-th path segment counted from the end (1 = file name)."""
    parts = F.split(path, "/")
    return F.when(F.size(parts) >= from_end, F.element_at(parts, -from_end))


def is_json_path(path: Column) -> Column:
    return path.endswith(".json")


def json_entity(path: Column) -> Column:
    """File name without its final `.json`; NULL for other suffixes.  Case, dots and dashes stay."""
    name = path_segment(path, 1)
    return F.when(is_json_path(path), F.regexp_replace(name, r"\.json\z", ""))


def extract_date_from_path(path: Column) -> Column:
    """Second-to-last segment as a date when it is a valid yyyy-MM-dd date, else NULL."""
    seg = path_segment(path, 2)
    return F.when(seg.rlike(_DATE_TEXT), seg.try_cast("date"))
