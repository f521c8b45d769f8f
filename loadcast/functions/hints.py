"""Expression wrappers that tune Spark's performance without changing the result."""

from __future__ import annotations


def prevent_inlining(expression: str) -> str:
    """Wrap an expensive expression so downstream filters reuse its result without recomputing it.

    Predicate pushdown inlines a projected expression into every condition that references it, but
    Spark never pushes such a filter through a generator.
    """
    return f"explode(array({expression}))"


def isolate_codegen(expression: str) -> str:
    """Exclude the projection containing this double expression from whole-stage codegen.

    Fused with adjacent operators, a large projection compiles to one method of over 8000 bytes,
    which the JVM interprets instead of JIT-compiling, about ten times more slowly. On its own, it
    is split into short methods. Spark never fuses a lambda function, and this one is evaluated
    only when the value is NaN.
    """
    return f"nanvl({expression}, transform(array({expression}), value -> value)[0])"
