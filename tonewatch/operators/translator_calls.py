"""Call a translation service in batches from the executors, isolating failures to the names it rejects."""

import logging
import sys
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewatch.session import get_parallelism
from tonewatch.sources import schemas
from tonewatch.sources.scratch import materialize

# Pickle this module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Takes names and returns (detected language, English text) for each; either may be None.
Translator = Callable[..., Sequence[tuple[str | None, str | None]]]

# (detected language, English text, error message)
_Outcome = tuple[str | None, str | None, str | None]


@dataclass(frozen=True)
class RetryPolicy:
    """Retry settings for a request that raises or does not return one result per name.

    The request is tried up to ``attempts`` times, with exponential backoff starting at ``pause`` seconds. It is then
    bisected recursively down to single names, which get the same number of attempts. One bad name among n costs
    about 2 log2(n) extra calls. ``outages`` are service-level errors unrelated to the input, such as an exhausted
    quota: if one persists through all attempts, the rest of the batch fails without further calls.
    """

    attempts: int = 3
    pause: float = 0.5
    outages: tuple[type[Exception], ...] = ()

    def __post_init__(self) -> None:
        if self.attempts < 1:
            raise ValueError("a request needs at least one attempt")


class _BatchCall:
    """Sends the requests for one batch, retrying and bisecting on failure."""

    def __init__(self, translator: Translator, retries: RetryPolicy):
        self.translator = translator
        self.retries = retries
        self.outage: str | None = None

    def outcomes(self, request: pa.Table, is_whole: bool = True) -> list[_Outcome]:
        if self.outage:
            return [(None, None, self.outage)] * len(request)
        try:
            return self._send(request, persevere=is_whole or len(request) == 1)
        except self.retries.outages as error:
            self.outage = _format_error(error)
            return self.outcomes(request)
        except Exception as error:
            if len(request) == 1:
                return [(None, None, _format_error(error))]
        mid = len(request) // 2
        return self.outcomes(request[:mid], is_whole=False) + self.outcomes(
            request[mid:], is_whole=False
        )

    def _send(self, request: pa.Table, persevere: bool) -> list[_Outcome]:
        for attempt in range(self.retries.attempts - 1):
            try:
                return self._ask(request)
            except Exception as error:
                if not (persevere or isinstance(error, self.retries.outages)):
                    raise
                logging.getLogger("tonewatch").info(
                    "retrying %d translations after %r", len(request), error
                )
            time.sleep(self.retries.pause * 2**attempt)
        return self._ask(request)

    def _ask(self, request: pa.Table) -> list[_Outcome]:
        hints = request.to_pydict()
        results = [
            (language, text, None)
            for language, text in self.translator(hints.pop("name_clean"), **hints)
        ]
        if len(results) != len(request):
            raise ValueError(f"{len(results)} answers came for {len(request)} names")
        if not all(
            isinstance(value, str | None) for result in results for value in result
        ):
            raise TypeError("an answer is not text")
        return results


def _format_error(error: Exception) -> str:
    return f"{type(error).__name__}: {error}"


def call_translator(
    batches: DataFrame,
    translator: Translator,
    after_reply_id: int = 0,
    retries: RetryPolicy = RetryPolicy(),
    hints: DataFrame | None = None,
) -> DataFrame:
    """Send each request batch to ``translator`` on an executor, and return rows for ``translator_replies``.

    If every request for a name failed, an extra ``error`` column holds the reason. ``hints`` has at most one
    row per ``name_clean``; each of its other columns, such as a known language, is passed to the translator as a
    keyword argument with one value per name. The replies are materialized before they are returned, so reusing them
    does not call the service again. A lost task does resend its batches when it is retried.
    """
    request_columns = hints.columns if hints else ["name_clean"]

    def translate_batch(batch: pa.Table) -> pa.Table:
        batch = batch.sort_by("reply_id")
        outcomes = _BatchCall(translator, retries).outcomes(
            batch.select(request_columns)
        )
        result_arrays = (pa.array(values, pa.string()) for values in zip(*outcomes))
        return pa.table(
            [batch["reply_id"], batch["name_clean"], *result_arrays],
            names=output_columns,
        )

    schema = f"{schemas.TRANSLATOR_REPLIES}, error string"
    output_columns = schemas.get_column_names(schema)
    batch_size = batches.agg(F.max("batch_position")).scalar()
    reply_id = (
        after_reply_id + (F.col("batch_no") - 1) * batch_size + F.col("batch_position")
    )
    requests = batches.select("batch_no", reply_id.alias("reply_id"), "name_clean")
    if hints:
        requests = requests.join(hints, "name_clean", "left")
    # Repartition explicitly: the data is so small that Spark would otherwise make all the calls from one task.
    repartitioned = requests.repartition(
        get_parallelism(batches.sparkSession), "batch_no"
    )
    return materialize(
        repartitioned.groupBy("batch_no").applyInArrow(translate_batch, schema)
    )
