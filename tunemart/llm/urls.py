"""Column expressions for URL parsing and canonicalization. Malformed URLs never raise errors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Capture groups: host, port, path and query. The scheme, user info and fragment are ignored.
_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:]*)(?::([^/?#]*))?([^?#]*)\??([^#]*)"
_IP_ADDRESS_PATTERN = r"^(\d+(\.\d+){3}|\[.*\])$"


def extract_host(url: Column) -> Column:
    """Return the lowercase host without leading or trailing dots."""
    return F.btrim(F.lower(F.regexp_extract(url, _URL_PATTERN, 1)), F.lit(". "))


def path(url: Column) -> Column:
    """Return the path without leading or trailing slashes."""
    return F.btrim(F.regexp_extract(url, _URL_PATTERN, 3), F.lit("/ "))


def is_ip_address(host: Column) -> Column:
    return host.rlike(_IP_ADDRESS_PATTERN)


def to_surt_key(url: Column) -> Column:
    """Build a SURT key that sorts a domain's pages together, such as ``com,example,blog)/post?a=1&b=2``.

    The scheme, user info, ``www``, default ports, fragment, case and query parameter order are ignored. The key
    contains no whitespace. A null URL maps to ``-``.
    """
    host = F.regexp_replace(extract_host(url), r"^www\d*\.", "")
    reversed_host = F.when(is_ip_address(host), host).otherwise(
        F.array_join(F.reverse(F.split(host, r"\.")), ",")
    )
    port = F.regexp_extract(url, _URL_PATTERN, 2)
    query = F.lower(F.regexp_extract(url, _URL_PATTERN, 4))
    key = F.concat(
        reversed_host,
        F.when(port.isin("", "80", "443"), "").otherwise(F.concat(F.lit(":"), port)),
        F.lit(")/"),
        F.lower(path(url)),
        F.when(query == "", "").otherwise(
            F.concat(F.lit("?"), F.array_join(F.sort_array(F.split(query, "&")), "&"))
        ),
    )
    return F.coalesce(F.regexp_replace(key, r"[\x00-\x20]", "%20"), F.lit("-"))
