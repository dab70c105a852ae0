"""Exchange-rate responses from a service that the caller supplies."""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, functions as F

# Gives the status code and body for a date, or None without an answer.
RateService = Callable[[dt.date], tuple[int, str] | None]


def _failed(answer: tuple[int, str] | None) -> bool:
    """Whether asking again may help: no answer, too many requests, or a fault of the service."""
    return answer is None or answer[0] is None or answer[0] == 429 or answer[0] >= 500


def ask_rates(dates: DataFrame, service: RateService, at_once: int = 8, attempts: int = 2, wait: float = 1.0) -> DataFrame:
    """Call ``service`` for every row of ``dates``, on the executors.

    The dates are dealt to ``at_once`` tasks, which ask one after another, so
    the service never sees more calls together. A call that raises, gets no
    answer, or is answered with status 429 or 500 and above is repeated after
    ``wait`` seconds, doubled each time, until it was tried ``attempts`` times.

    Returns ``date, answered, status_code, payload, error`` of the last try. A
    call that raises counts as not answered and leaves its message in
    ``error``, so one bad date does not stop the others. Store the result
    before reading it twice: every evaluation calls the service again.
    """
    def ask(date):
        for attempt in range(attempts):
            if attempt:
                time.sleep(wait * 2 ** (attempt - 1))
            answer, error = None, None
            try:
                answer = service(date)
            except Exception as failure:
                error = repr(failure)
            if not _failed(answer):
                break
        return (False, None, None, error) if answer is None else (True, *answer, None)

    call = F.udf(ask, "answered boolean, status_code int, payload string, error string").asNondeterministic()
    return dates.repartition(at_once).select("date", call("date").alias("answer")).select("date", "answer.*")
