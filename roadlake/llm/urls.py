"""The parts of a URL, as built-in expressions."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    reverse,
    sort_array,
    split,
    translate,
)

_URL_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"


def url_host(url: Column) -> Column:
    """From the first `://` to `/`, `?`, `#` or the end, A to Z in lower case; else empty."""
    return translate(_part(url, 1), ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """From the host to `?`, `#` or the end; empty for a URL that is null or has no `://`."""
    return _part(url, 2)


def url_key(url: Column) -> Column:
    """A key that sorts a site's pages together, such as `org,example)/a?x=1&y=2`.

    The host's labels are reversed and the parameters sorted. Scheme, user, a leading `www.`,
    default ports, fragment, case and control characters are left out, and spaces are escaped.
    """
    host = regexp_replace(url_host(url), r"^(.*@)?(www\d*\.)?|\.?(:80|:443)?\z", "")
    labels = array_join(reverse(split(regexp_replace(host, r":\d+\z", ""), r"\.")), ",")
    path = coalesce(nullif(url_path(url), lit("")), lit("/"))
    parameters = nullif(array_join(sort_array(split(_part(url, 3), "&")), "&"), lit(""))
    port = regexp_extract(host, r":\d+\z", 0)
    key = lower(concat(labels, port, lit(")"), concat_ws("?", path, parameters)))
    return regexp_replace(replace(key, lit(" "), lit("%20")), r"\p{Cntrl}", "")


def _part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PATTERN, group)
