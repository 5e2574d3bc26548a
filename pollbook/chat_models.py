"""LLM clients for the summary job. Any callable matching ``ChatModel`` can be used instead."""

import hashlib
import json
import os
import time
import urllib.request
from dataclasses import dataclass
from http import HTTPStatus
from urllib.error import HTTPError


@dataclass(frozen=True)
class HttpChatModel:
    """A service with a ``/chat/completions`` endpoint.

    The key is read on each executor from the environment variable named by ``key_variable``, so it never
    becomes part of a task or a log. Without a variable no key is sent. A request that meets a rate limit or a server
    error is repeated after each of the ``pauses_seconds``.
    """

    base_url: str
    key_variable: str | None = None
    timeout_seconds: float = 120
    pauses_seconds: tuple[float, ...] = (2, 10, 60)

    def __call__(self, request_json: str) -> str:
        for delay in self.pauses_seconds:
            try:
                return self._post(request_json)
            except HTTPError as error:
                if (
                    error.code != HTTPStatus.TOO_MANY_REQUESTS
                    and error.code < HTTPStatus.INTERNAL_SERVER_ERROR
                ):
                    raise
            time.sleep(delay)
        return self._post(request_json)

    def _post(self, request_json: str) -> str:
        request = urllib.request.Request(
            f"{self.base_url.rstrip('/')}/chat/completions", request_json.encode()
        )
        request.add_header("Content-Type", "application/json")
        if self.key_variable:
            request.add_unredirected_header(
                "Authorization", f"Bearer {os.environ[self.key_variable]}"
            )
        with urllib.request.urlopen(request, timeout=self.timeout_seconds) as response:
            return response.read().decode()


def dry_run_model(request_json: str) -> str:
    """Return a stub response containing the SHA-256 of the user message, for offline dry runs with no API cost.

    Raises on an empty README, so a dry run also exercises the quarantine path.
    """
    prompt = json.loads(request_json)["messages"][-1]["content"]
    if prompt.endswith("\n\n----\n<README>\n\n</README>"):
        raise ValueError("The readme is empty.")
    digest = hashlib.sha256(prompt.encode()).hexdigest()
    return json.dumps(
        {"choices": [{"message": {"role": "assistant", "content": f" {digest}\n"}}]}
    )
