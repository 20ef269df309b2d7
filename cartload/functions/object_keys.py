"""The parts of an object key such as ``raw-data/shop7/orders.csv``."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def get_file_name(key: Column | str) -> Column:
    """Return the part after the last slash, which is empty for a folder marker."""
    return F.substring_index(key, "/", -1)


def get_folder(key: Column | str) -> Column:
    """Return the key up to and including its last slash."""
    return F.left(key, F.length(key) - F.length(get_file_name(key)))


def strip_prefix(key: Column | str, prefix: str) -> Column:
    """Remove ``prefix`` from a key that must start with it. Later occurrences are kept."""
    return F.substr(key, F.lit(len(prefix) + 1))


def extract_delivery_id(key: Column | str) -> Column:
    """The number of the last ``delivery_id=<n>`` folder in the key, or 0 if there is none."""
    delivery_id = F.regexp_extract(key, "(?s).*(?:^|/)delivery_id=(-?[0-9]{1,19})/", 1)
    return F.coalesce(F.nullif(delivery_id, F.lit("")).try_cast("bigint"), F.lit(0))
