"""Fetching one URL from inside a task."""

import time
from collections.abc import Callable
from http.client import HTTPException
from typing import Any, BinaryIO
from urllib.error import HTTPError
from urllib.request import urlopen

Fetch = Callable[..., tuple[int | None, Any]]
"""Takes a URL and returns the HTTP status and the body, or two Nones if no answer came; see `fetch_url`."""

_RETRYABLE_STATUSES = (None, 429, 500, 502, 503, 504)


def fetch_url(
    url: str,
    attempts: int = 3,
    timeout_s: float = 60,
    pause_s: float = 2,
    receive: Callable[[BinaryIO], Any] = lambda body: body.read(),
) -> tuple[int | None, Any]:
    """Fetch a URL, trying again after failures that may pass. Failure is a result, so one bad URL stops no job.

    `receive` gets a successful answer as a stream, and what it returns stands for the body.
    """
    status, body = _fetch_once(url, timeout_s, receive)
    for retry in range(attempts - 1):
        if status not in _RETRYABLE_STATUSES:
            break
        time.sleep(pause_s * 2**retry)
        status, body = _fetch_once(url, timeout_s, receive)
    return status, body


def _fetch_once(
    url: str, timeout_s: float, receive: Callable[[BinaryIO], Any]
) -> tuple[int | None, Any]:
    try:
        with urlopen(url, timeout=timeout_s) as answer:
            return answer.status or 200, receive(answer)
    except HTTPError as refusal:
        return refusal.code, str(refusal.reason).encode()
    except (OSError, HTTPException):
        return None, None
