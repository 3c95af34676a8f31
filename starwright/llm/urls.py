"""URL parsing expressions. Nothing is decoded, and the port is treated as part of the host."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def lowercase_ascii(text: Column) -> Column:
    """Lowercase A-Z in `text`, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_host(url: Column) -> Column:
    """Extract the lowercased host, from the first `://` up to `/`, `?` or `#`; empty if absent."""
    return lowercase_ascii(
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 1)
    )


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`; empty if there is no `://`."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 2)
