"""A client for chat-completion services, using only the standard library."""

import json
import os
import time
from dataclasses import dataclass
from http import HTTPStatus
from urllib.error import HTTPError
from urllib.request import Request, urlopen


@dataclass(frozen=True)
class ChatEndpoint:
    """Posts a chat request to ``url`` and returns the text of the first choice.

    The API key is read from the executor's environment, so it never appears in a query plan or log.
    Rate limits, server errors and network errors are retried with exponential backoff.
    """

    url: str
    key_variable: str = "OPENAI_API_KEY"
    timeout_seconds: float = 120.0
    attempts: int = 4
    first_pause_seconds: float = 2.0

    def __call__(self, request: dict) -> str:
        for attempt in range(self.attempts - 1):
            try:
                return self._post(request)
            except OSError as error:
                if not _is_retryable(error):
                    raise
                time.sleep(self.first_pause_seconds * 2**attempt)
        return self._post(request)

    def _post(self, request: dict) -> str:
        headers = {"Content-Type": "application/json"}
        if api_key := os.environ.get(self.key_variable):
            headers["Authorization"] = f"Bearer {api_key}"
        http_request = Request(self.url, json.dumps(request).encode("utf-8"), headers)
        with urlopen(http_request, timeout=self.timeout_seconds) as response:
            return json.load(response)["choices"][0]["message"]["content"]


def _is_retryable(error: OSError) -> bool:
    if not isinstance(error, HTTPError) or error.code == HTTPStatus.TOO_MANY_REQUESTS:
        return True
    return error.code >= HTTPStatus.INTERNAL_SERVER_ERROR
