"""One table of remembered words per Python worker.

Spark hands its workers on from stage to stage. Without this, each would still hold the words that
every earlier kind of work had remembered.
"""

from __future__ import annotations

_in_use: list[dict] = []


def take_over(words: dict) -> None:
    """Make ``words`` the table in use and empty the one used before; call it before a word is added."""
    if not _in_use or _in_use[0] is not words:
        for earlier in _in_use:
            earlier.clear()
        _in_use[:] = [words]
