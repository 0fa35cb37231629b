"""The leading eigenvectors of a symmetric matrix that is known only by its products."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

#: Multiplies the matrix with all columns of an array at once.
Product = Callable[[np.ndarray], np.ndarray]


def jacobi_davidson(product: Product, size: int, count: int, tolerance: float = 4e-14,
                    inner_steps: int = 4, rounds: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    The matrix must have no negative eigenvalues. Each round takes the best
    approximations in a subspace (Rayleigh-Ritz), keeps those whose residual is
    below ``tolerance`` times the largest eigenvalue (locking), and widens the
    subspace by a correction for each of the others. The corrections of a round
    are solved side by side, so one pass over the data serves them all. Raises
    ArithmeticError if residuals stay larger after all ``rounds``.
    """
    count = min(count, size)
    width, most = min(size, count + 2), min(size, 8 * (count + 2))
    start = np.random.default_rng(0).standard_normal((size, width))
    locked, values = np.empty((size, 0)), np.empty(0)
    basis, images = np.empty((size, 0)), np.empty((size, 0))
    new = start
    for _ in range(rounds):
        new = _orthonormal(new, np.hstack([locked, basis]))
        if new.shape[1]:
            basis, images = np.hstack([basis, new]), np.hstack([images, product(new)])
        small = basis.T @ images
        ritz, mix = np.linalg.eigh((small + small.T) / 2)
        ritz, mix = ritz[::-1], mix[:, ::-1]
        vectors, residuals = basis @ mix, images @ mix - (basis @ mix) * ritz
        largest = max(*values, ritz[0], np.finfo(float).tiny)
        near = np.linalg.norm(residuals, axis=0) <= tolerance * largest
        # The leading ones are locked in turn, so none is passed over.
        done = min(int(np.argmin(np.append(near, False))), count - len(values))
        locked, values = np.hstack([locked, vectors[:, :done]]), np.append(values, ritz[:done])
        if len(values) == count:
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]
        # What is left of the subspace goes on in terms of its own approximations.
        kept = slice(done, None if basis.shape[1] < most else done + 2 * width)
        basis, images = vectors[:, kept], images @ mix[:, kept]
        aims = slice(done, done + min(width, count + 1 - len(values)))
        new = _corrections(product, np.hstack([locked, vectors[:, aims]]), ritz[aims],
                           residuals[:, aims], inner_steps)
    raise ArithmeticError(f"{count - len(values)} of {count} eigenvectors did not converge")


def _orthonormal(new: np.ndarray, others: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``new`` adds to the orthonormal ``others``."""
    kept = others
    for column in new.T:
        length = np.linalg.norm(column)
        if not length:
            continue
        column = column / length
        for _ in range(3):  # repeated, since cancellation leaves errors the first time
            column = column - kept @ (kept.T @ column)
            rest = np.linalg.norm(column)
            if rest < 1e-12:
                break
            column = column / rest
        else:
            kept = np.column_stack([kept, column])
    return kept[:, others.shape[1]:]


def _corrections(product: Product, near: np.ndarray, values: np.ndarray, residuals: np.ndarray,
                 steps: int) -> np.ndarray:
    """Solve (I - QQ')(A - value)(I - QQ') t = -residual for each value by MINRES.

    Q are the ``near`` eigenvectors. Each system has a Lanczos basis of its own,
    on which the residual is made least after the last of the ``steps``.
    """
    def outside(x: np.ndarray) -> np.ndarray:
        return x - near @ (near.T @ x)

    right = -outside(residuals)
    lengths = np.linalg.norm(right, axis=0)
    active = np.flatnonzero(lengths)
    steps = min(steps, near.shape[0] - near.shape[1])
    if steps < 1 or not len(active):
        return right
    bases = [[right[:, i] / lengths[i]] for i in active]
    heads: list[list[np.ndarray]] = [[] for _ in active]
    for _ in range(steps):
        last = np.column_stack([b[-1] for b in bases])
        moved = outside(product(last) - last * values[active])
        for basis, head, column in zip(bases, heads, moved.T):
            known = np.column_stack(basis)
            parts = known.T @ column
            column = column - known @ parts
            column, again = column - known @ (known.T @ column), known.T @ column
            rest = np.linalg.norm(column)
            head.append(np.append(parts + again, rest))
            basis.append(column / rest if rest > 1e-300 else np.zeros_like(column))
    found = []
    for i, basis, head in zip(active, bases, heads):
        small = np.zeros((steps + 1, steps))
        for j, parts in enumerate(head):
            small[:len(parts), j] = parts
        target = np.zeros(steps + 1)
        target[0] = lengths[i]
        found.append(np.column_stack(basis[:steps]) @ np.linalg.lstsq(small, target, rcond=None)[0])
    return np.column_stack(found)
