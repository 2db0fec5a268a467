"""Canonicalise URLs into SURT-style keys that sort by domain."""

import re
import string
from urllib.parse import quote

_URL_PATTERN = re.compile(
    r"""(?P<scheme>[a-z][a-z0-9+.-]*+):// (?:[^/?\#]*@)? (?P<host>\[[^\]/]*+\]|[^/?\#:]*+) (?::(?P<port>[^/?\#]*+))?
        (?P<path>[^?\#]*+) (?:\?(?P<query>[^\#]*+))?""",
    re.IGNORECASE | re.VERBOSE,
)
_IP_ADDRESS_PATTERN = re.compile(r"[0-9.]+|\[.*\]")
_DEFAULT_PORTS = {"http": "80", "https": "443"}


def percent_encode_url(url: str | None) -> str:
    """Percent-encode spaces, control characters and non-ASCII characters. A null or empty URL becomes `about:blank`."""
    return quote(url or "about:blank", safe=string.punctuation)


def url_key(url: str | None) -> str:
    """Return a URL's SURT-style key, such as `com,example,news)/a?x=1`, which sorts a domain's hosts together.

    Ignores the scheme, user info, default port, leading `www`, fragment, host case and query parameter order.
    A string without a host is only percent-encoded.
    """
    if not (parts := _URL_PATTERN.match(url := percent_encode_url(url))):
        return url
    port = (
        ""
        if parts["port"] in (None, "", _DEFAULT_PORTS.get(parts["scheme"].lower()))
        else f":{parts['port']}"
    )
    query = f"?{'&'.join(sorted(parts['query'].split('&')))}" if parts["query"] else ""
    return f"{host_key(parts['host'])}{port}){parts['path'] or '/'}{query}"


def host_key(host: str) -> str:
    """Normalise a host and join its labels with commas in reverse order. IP addresses are not reversed."""
    host = host.lower().rstrip(".").removeprefix("www.")
    return (
        host
        if _IP_ADDRESS_PATTERN.fullmatch(host)
        else ",".join(reversed(host.split(".")))
    )
