"""CLI entry point for corpus queries: ``python -m brickyield.llm <query> --inputs <folder>``."""

import inspect

from brickyield.__main__ import main
from brickyield.llm import queries

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
}

if __name__ == "__main__":
    main(jobs=QUERIES)
