"""Bounded Levenshtein distance using a banded bit-parallel algorithm (Myers; Hyyrö)."""


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    """Return whether two strings differ by at most ``max_edits`` character insertions, deletions and substitutions.

    Only the 2 * ``max_edits`` + 1 central diagonals of the distance matrix matter. Deltas between adjacent cells are
    stored as bit vectors, and each character of the shorter string moves the band one column right and one row down.
    """
    longer, shorter = (left, right) if len(left) >= len(right) else (right, left)
    distance = len(longer) - len(shorter)
    band_mask = (1 << 2 * max_edits + 1) - 1
    final_diagonal_bit = 1 << max_edits + distance
    vert_pos = band_mask >> max_edits << max_edits
    vert_neg = 0
    for column, character in enumerate(shorter):
        if distance > max_edits:
            return False
        match_mask = 0
        row = max(column - max_edits, 0) - 1
        while (row := longer.find(character, row + 1, column + max_edits + 1)) >= 0:
            match_mask |= 1 << row - column + max_edits
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        ) & band_mask
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        vert_pos = (horiz_neg | ~(diag_zero >> 1 | horiz_pos)) & band_mask
        vert_neg = diag_zero >> 1 & horiz_pos
        distance += not diag_zero & final_diagonal_bit
    return distance <= max_edits
