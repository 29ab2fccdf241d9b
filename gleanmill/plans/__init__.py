"""The firm's jobs, by subject. Each takes a session and the folder of the source tables.

A job that stores tables also takes ``output_dir``. Without one it writes to a scratch folder that
lasts until the application ends.

Where plain SQL can state a job's result, it lies beside the job as ``<job name>.sql``, in the
DuckDB dialect. The tests hold every job to its statement.
"""

import re
from collections.abc import Callable
from importlib import resources


def get_sql_statement(job: Callable) -> str:
    """The SQL that states what ``job`` returns, over views named like the source tables.

    In a statement, ``${name}`` stands for the query in ``name.sql`` of the same folder, and
    ``${subject.name}`` for that of another subject.
    """
    return _load_sql(job.__module__.rpartition(".")[0], job.__name__)


def _load_sql(package: str, name: str) -> str:
    def include(placeholder: re.Match) -> str:
        subject, _, query = placeholder[1].rpartition(".")
        return _load_sql(f"{__name__}.{subject}" if subject else package, query)

    text = resources.files(package).joinpath(f"{name}.sql").read_text("utf-8")
    return re.sub(r"\$\{([\w.]+)\}", include, text)
