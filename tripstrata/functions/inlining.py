"""Codegen workaround that keeps wide projections fast.

Spark generates one method for a whole projection. The larger the method, the fewer of its calls the
JVM inlines, and above 8,000 bytes it is not JIT-compiled at all.
"""

from __future__ import annotations


def prevent_inlining(expression: str) -> str:
    """Return equivalent SQL that Spark evaluates in a separate generated method.

    In a projection, subexpression elimination moves a repeated expression into a method that is called
    once per row. This does not apply to filters or conditional branches, which would evaluate it twice.
    """
    return f"least({expression}, {expression})"
