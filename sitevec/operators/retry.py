"""Retry batched service calls, isolating failures so that one bad item does not fail its batch."""

import math
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import batched, count
from typing import Any


class ConfigurationError(Exception):
    """An error that affects every item, such as a missing API key. Fails the job immediately."""


class ServiceError(Exception):
    """A failed request. The message never includes the URL or headers, which may hold API keys."""


class ServiceUnavailableError(ServiceError):
    """A service failure not caused by any item. ``retry_after`` is the requested wait in seconds."""

    def __init__(self, reason: str, retry_after: float = 0):
        super().__init__(reason)
        self.retry_after = retry_after


@dataclass(frozen=True)
class RetryPolicy:
    """Retries a failed call up to ``times`` times, with exponential backoff from ``pause`` seconds."""

    times: int = 3
    pause: float = 0.5

    def call_each(
        self, batch_fn: Callable[[Sequence], Sequence], items: Sequence
    ) -> list[Any]:
        """Return each item's result, or the exception from its last attempt.

        Items are sent as one batch, as are the failed items on the first of several retries. Later
        retries use progressively smaller batches, and the last sends items individually. A request
        that raises ``ServiceUnavailableError`` has its own retries and is never split, since no item
        caused the failure.
        """
        results = self._attempt(batch_fn, items) if items else []
        for retry in range(self.times):
            failed_indices = [
                i for i, result in enumerate(results) if _is_item_error(result)
            ]
            if not failed_indices:
                break
            time.sleep(self.pause * 2**retry)
            retries_left = self.times - retry
            single_batch = retry == 0 and retries_left > 1
            batch_size = (
                len(failed_indices)
                if single_batch
                else math.ceil(len(failed_indices) ** (1 - 1 / retries_left))
            )
            for batch in batched(failed_indices, batch_size):
                for index, result in zip(
                    batch, self._attempt(batch_fn, [items[i] for i in batch])
                ):
                    results[index] = result
        return results

    def _attempt(
        self, batch_fn: Callable[[Sequence], Sequence], items: Sequence
    ) -> list[Any]:
        for retry in count():
            try:
                return [
                    result for _, result in zip(items, batch_fn(items), strict=True)
                ]
            except ConfigurationError:
                raise
            except Exception as error:
                if _is_item_error(error) or retry == self.times:
                    return [error] * len(items)
                time.sleep(max(self.pause * 2**retry, error.retry_after))


def format_error(error: Exception) -> str:
    """Format an exception for an ``error_text`` column."""
    return f"{type(error).__name__}: {error}"


def _is_item_error(result: Any) -> bool:
    return isinstance(result, Exception) and not isinstance(
        result, ServiceUnavailableError
    )
