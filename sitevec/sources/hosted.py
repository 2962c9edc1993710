"""HTTP clients for a scraping proxy, an embedding service and hosted stores.

The clients run on the executors and plug into ``LiveWeb``, ``Embedder`` and ``push_records``.
API keys are also read on the executors, which keeps them out of query plans. Error messages never
include request contents.
"""

import os
import threading
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from email.utils import mktime_tz, parsedate_tz
from typing import Any

import requests

from sitevec.operators.fetch import Reply
from sitevec.operators.retry import (
    ConfigurationError,
    ServiceError,
    ServiceUnavailableError,
)

# Caps an embedding request at 256,000 tokens when every text uses its full token budget.
TEXTS_PER_REQUEST = 32

# Authentication failures, and transient errors unrelated to the request payload.
AUTH_ERROR_STATUSES = (401, 403, 407)
RETRYABLE_STATUSES = (408, 429, 502, 503, 504)

# Upper bound on the Retry-After delay, in seconds.
MAX_RETRY_AFTER = 300

_thread_local = threading.local()


@dataclass(frozen=True)
class EnvironmentKey:
    """Reads an API key from the named environment variable on the executors."""

    variable: str

    def __call__(self) -> str:
        if self.variable not in os.environ:
            raise ConfigurationError(f"{self.variable} is not set on the executors")
        return os.environ[self.variable]


@dataclass(frozen=True)
class Service:
    """An HTTP client for one endpoint and its API key. Each thread reuses its own session.

    POST requests send the key as a bearer token, or in the ``key_header`` header if that is set.
    """

    url: str
    key: Callable[[], str]
    timeout: float = 30
    connect: Callable[[], requests.Session] = requests.Session
    key_header: str | None = None

    def request(self, method: str, **kwargs: Any) -> requests.Response:
        """Send one request and return the response regardless of its status code."""
        cached_client, session = vars(_thread_local).get(self.url, (None, None))
        if cached_client != self:
            _, session = vars(_thread_local)[self.url] = self, self.connect()
        try:
            return session.request(method, self.url, timeout=self.timeout, **kwargs)
        except Exception as exc:
            raise ServiceError(type(exc).__name__) from None

    def post(self, **kwargs: Any) -> requests.Response:
        """POST a JSON payload and raise if the request fails."""
        auth_value = self.key() if self.key_header else f"Bearer {self.key()}"
        headers = {
            self.key_header or "Authorization": auth_value,
            "Content-Type": "application/json",
        }
        try:
            response = self.request("POST", headers=headers, **kwargs)
        except ServiceError as exc:
            raise ServiceUnavailableError(str(exc)) from None
        if response.status_code in AUTH_ERROR_STATUSES:
            raise ConfigurationError("the service refused the key")
        if response.status_code in RETRYABLE_STATUSES:
            raise ServiceUnavailableError(
                f"status {response.status_code}", _parse_retry_after(response)
            )
        if not response.ok:
            raise ServiceError(f"status {response.status_code}")
        return response


def _parse_retry_after(response: requests.Response) -> float:
    """Parse the ``Retry-After`` header (seconds or an HTTP date) into a capped delay in seconds."""
    retry_after = response.headers.get("Retry-After", "").strip()
    if retry_date := parsedate_tz(retry_after):
        return min(mktime_tz(retry_date) - time.time(), MAX_RETRY_AFTER)
    return min(float(retry_after), MAX_RETRY_AFTER) if retry_after.isdecimal() else 0


@dataclass(frozen=True)
class ScrapingProxy:
    """Fetches a page through a proxy, without rendering JavaScript.

    The proxy forwards the target site's auth errors. To distinguish them from its own, a second
    request is sent with an empty URL; if that is also rejected, the key is invalid and the job fails.
    """

    service: Service

    def __call__(self, url: str) -> Reply:
        response = self._get(url)
        if (
            response.status_code in AUTH_ERROR_STATUSES
            and self._get("").status_code in AUTH_ERROR_STATUSES
        ):
            raise ConfigurationError("the proxy refused the key")
        if "charset" not in response.headers.get("Content-Type", "").lower():
            response.encoding = "utf-8"
        return Reply(response.status_code, response.text)

    def _get(self, url: str) -> requests.Response:
        # The query parameters that the proxy expects.
        query = {"api_key": self.service.key(), "url": url, "render_js": "false"}
        return self.service.request("GET", params=query)


@dataclass(frozen=True)
class HostedModel:
    """Posts ``{"model", "input": [...]}`` and reads ``{"data": [{"index", "embedding"}]}``."""

    service: Service
    name: str

    def __call__(self, texts: Sequence[str]) -> list[list[float] | None]:
        # Skip blank texts: a single one would make the service reject the whole request.
        non_blank_indices = [index for index, text in enumerate(texts) if text.strip()]
        vectors = [None] * len(texts)
        if non_blank_indices:
            payload = {
                "model": self.name,
                "input": [texts[index] for index in non_blank_indices],
            }
            for item in self.service.post(json=payload).json()["data"]:
                vectors[non_blank_indices[item["index"]]] = item["embedding"]
        return vectors


@dataclass(frozen=True)
class HostedStore:
    """Upserts records by posting ``{"<member>": [record, ...]}``."""

    service: Service
    member: str

    def __call__(self, records: Sequence[str]) -> list[None]:
        self.service.post(data=f'{{"{self.member}":[{",".join(records)}]}}'.encode())
        return [None] * len(records)
