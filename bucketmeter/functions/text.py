"""String functions for object keys, request URIs and names."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters other than the slash that normally terminate a folder name in a request URI.
URI_DELIMITERS = "%& "


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only; ``lower`` would also convert Unicode look-alikes such as the Kelvin sign."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def top_level_name(key: str) -> Column:
    """Return the part of a key before the first slash, or the whole key if it has no slash."""
    return F.substring_index(key, "/", 1)


def top_level_folder(key: str) -> Column:
    """Return a key's top-level folder, or null for a key at the bucket root."""
    return F.expr(
        f"CASE WHEN contains({key}, '/') THEN substring_index({key}, '/', 1) END"
    )


def percent_decode(text: str) -> Column:
    """Decode ``%XX`` escapes once as UTF-8, preserving ``+``. Strings with a malformed escape are left unchanged."""
    return F.expr(f"""
        CASE WHEN contains({text}, '%') AND {text} NOT RLIKE '%(?![0-9A-Fa-f]{{2}})'
        THEN try_url_decode(replace({text}, '+', '%2B')) ELSE {text} END
    """)


def extract_listing_prefixes(
    uri: str, max_length: int, delimiters: str = URI_DELIMITERS
) -> Column:
    """Extract the value of each ``prefix=`` before the URI's last slash, up to the next slash or delimiter.

    Values are truncated to ``max_length``, so the cost is linear in URI length however often ``prefix=`` repeats.
    """
    to_last_slash = (
        f"left({uri}, length({uri}) - length(substring_index({uri}, '/', -1)))"
    )
    prefixes = f"regexp_extract_all({to_last_slash}, 'prefix=(?=([^/{delimiters}]{{0,{max_length}}}))', 1)"
    return F.expr(f"if(contains({uri}, 'prefix='), {prefixes}, array())")


def extract_listed_folder(uri: str) -> Column:
    """Extract the top-level folder from a URI's first ``prefix`` parameter; null or empty if there is none."""
    value = f"""regexp_extract({uri}, '[?&]prefix=([^& "]*)', 1)"""
    return F.when(
        F.expr(f"contains({uri}, 'prefix=')"),
        F.substring_index(percent_decode(value), "/", 1),
    )
