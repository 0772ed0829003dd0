"""Client for hosted models that expose the common chat completions API."""

import json
import os
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from http import HTTPStatus
from urllib.error import HTTPError
from urllib.request import Request, urlopen

from pyspark.sql import DataFrame, SparkSession

from lessonlens.functions.text import strip_to_null
from lessonlens.lanes import SYNONYM
from lessonlens.sources.inputs import read_inputs
from lessonlens.summaries.generation import ModelRequest, Summariser
from lessonlens.summaries.prompts import lesson_prompts

URL_ENV_VAR = "LESSONLENS_MODEL_URL"
MODEL_NAME_ENV_VAR = "LESSONLENS_MODEL_NAME"
API_KEY_ENV_VAR = "LESSONLENS_MODEL_KEY"

_TIMEOUT_SECONDS = 60


def post(request: Request) -> bytes:
    """Send an HTTP request and return the response body."""
    with urlopen(request, timeout=_TIMEOUT_SECONDS) as response:
        return response.read()


@dataclass(frozen=True)
class HostedModel:
    """Client for the model ``name`` at the chat completions endpoint ``url``.

    Rate limits, server errors and connection errors are retried. ``pauses`` holds the backoff
    delay, in seconds, before each retry.
    """

    url: str
    name: str
    api_key: str = field(repr=False)
    pauses: tuple[float, ...] = (1, 4, 16)
    send: Callable[[Request], bytes] = post

    def __call__(self, request: ModelRequest) -> str | None:
        body = {
            "model": self.name,
            "messages": [
                {"role": "system", "content": request.system},
                {"role": "user", "content": request.prompt},
            ],
            "temperature": request.temperature,
            "max_tokens": request.max_tokens,
        }
        http_request = Request(
            self.url, json.dumps(body).encode(), {"Content-Type": "application/json"}
        )
        http_request.add_unredirected_header("Authorization", f"Bearer {self.api_key}")
        return json.loads(self._send_with_retries(http_request))["choices"][0][
            "message"
        ]["content"]

    def _send_with_retries(self, http_request: Request) -> bytes:
        for delay in self.pauses:
            try:
                return self.send(http_request)
            except OSError as error:
                if not _is_retryable(error):
                    raise
                time.sleep(delay)
        return self.send(http_request)


def model_from_environment(
    environment: Mapping[str, str] = os.environ,
) -> HostedModel | None:
    """Build a client from the environment, or return None if the URL, name or API key is missing."""
    settings = [
        environment.get(name)
        for name in (URL_ENV_VAR, MODEL_NAME_ENV_VAR, API_KEY_ENV_VAR)
    ]
    return HostedModel(*settings) if all(settings) else None


def generate_summaries(
    spark: SparkSession, data_dir: str, summariser: Summariser | None = None
) -> DataFrame:
    """Return a hosted model's summary, or an error message, for each learner's synonym lessons.

    One row per learner, course and non-null lesson; nothing is written to the lesson table. If
    ``summariser`` is omitted, the model is configured from environment variables.
    """
    if summariser is None:
        model = model_from_environment()
        if model is None:
            raise RuntimeError(
                f"Set {URL_ENV_VAR}, {MODEL_NAME_ENV_VAR} and {API_KEY_ENV_VAR}"
            )
        summariser = Summariser(model)
    inputs = read_inputs(spark, data_dir)
    prompts_df = lesson_prompts(
        inputs.log(SYNONYM), inputs.words(), summariser.template
    )
    summary = strip_to_null("reply_text").alias("summary_text")
    return summariser.replies(prompts_df).select(
        *SYNONYM.lesson_keys, summary, "error_message"
    )


def _is_retryable(error: OSError) -> bool:
    if not isinstance(error, HTTPError):
        return True
    return error.code == HTTPStatus.TOO_MANY_REQUESTS or error.code >= 500
