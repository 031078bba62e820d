"""Capture per-row exceptions as values so that one bad row cannot fail the task."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any, TypeVar

T = TypeVar("T")


def try_call(func: Callable[..., T], *args: Any) -> tuple[T | None, str | None]:
    """Call ``func`` and return ``(result, None)``, or ``(None, error message)`` if it raises."""
    try:
        return func(*args), None
    except Exception as error:
        return None, error_text(error)


def error_text(error: Exception) -> str:
    """Format an exception as its type name and message."""
    return replace_lone_surrogates(f"{type(error).__name__}: {error}")


def replace_lone_surrogates(text: str) -> str:
    """Replace lone surrogates with ``?``; JSON allows them but UTF-8 cannot encode them."""
    return text.encode(errors="replace").decode()
