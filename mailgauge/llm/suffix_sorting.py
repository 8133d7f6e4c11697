"""Suffix array construction by grouping, without recursion or renaming.

The method follows Baier, "Linear-time suffix sorting: a new approach for suffix array construction" (2016), with the
second phase of Bertram, Ellert and Fischer, "Lyndon words accelerate suffix sorting" (2021).

The algorithm processes suffix groups sequentially, and most groups are tiny. To vectorise it with numpy, many
independent strings are sorted as a batch: each step processes the next group of every string.
"""

import numpy as np

from mailgauge.llm.arrays import concat_ranges, find_runs


class _SuffixGroups:
    """Suffixes partitioned into ordered groups. A group is a range of ``order``, identified by its first slot.

    The members of a group share a prefix, their *context*. It starts as one byte and grows into the longest prefix
    that is a Lyndon word. The contexts of the unprocessed suffixes partition their string, so these suffixes form a
    linked list. Sentinel positions before and after each string belong to the lowest group, -1.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.bounds = offsets
        self.strings = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        self.span = len(data) + len(offsets)
        first_bytes = self.strings << 8 | data
        by_first_byte = np.argsort(first_bytes)
        group_starts, sizes = find_runs(first_bytes[by_first_byte])

        self.order = by_first_byte + self.strings + 1
        self.slot = np.full(self.span, -1)
        self.slot[self.order] = np.arange(len(data))
        self.group = np.full(self.span, -1)
        self.group[self.order] = np.repeat(group_starts, sizes)
        self.size = np.zeros(len(data), np.int64)
        self.size[group_starts] = sizes
        self.previous = np.arange(-1, self.span - 1)
        self.next = np.arange(1, self.span + 1)
        self.repeats = np.zeros(self.span, np.int64)

    def refine(self) -> list[np.ndarray]:
        """Phase one: process the groups in descending order and return the slots that each step left unsorted."""
        starts, ends = self.bounds[:-1], self.bounds[1:]
        unsorted_slots = []
        while (is_active := ends > starts).any():
            starts, ends = starts[is_active], ends[is_active]
            groups = self.group[self.order[ends - 1]]
            sizes = ends - groups
            slots = concat_ranges(groups, sizes)
            self._raise(*self._unlink(self.order[slots], np.repeat(groups, sizes)))
            unsorted_slots.append(slots[np.repeat(sizes > 1, sizes)])
            ends = groups
        return unsorted_slots

    def _unlink(
        self, members: np.ndarray, groups: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Append the members' contexts to those of their previous smaller suffixes.

        Return those suffixes and the number of contexts appended to each. Afterwards, a member's ``repeats`` is the
        number of members directly after it, and its ``next`` points past them to a suffix in a lower group.
        """
        successors = self.next[members]
        is_last = self.group[successors] != groups
        successors = successors[is_last]
        groups = groups[is_last]
        prev_smaller = self.previous[members[is_last]]
        n_appended = np.ones(len(prev_smaller), np.int64)
        active = np.flatnonzero(self.group[prev_smaller] == groups)
        while len(active):
            member = prev_smaller[active]
            self.repeats[member], self.next[member] = (
                n_appended[active],
                successors[active],
            )
            n_appended[active] += 1
            prev_smaller[active] = self.previous[member]
            active = active[self.group[prev_smaller[active]] == groups[active]]
        self.next[prev_smaller], self.previous[successors] = successors, prev_smaller
        return prev_smaller, n_appended

    def _raise(self, suffixes: np.ndarray, n_appended: np.ndarray) -> None:
        """Move suffixes into new groups at the end of their old ones, in ascending order of ``n_appended``."""
        old_groups = self.group[suffixes]
        keys = old_groups * self.span + n_appended
        order = np.argsort(keys)[np.count_nonzero(old_groups < 0) :]
        suffixes = suffixes[order]
        old_groups = old_groups[order]
        keys = keys[order]

        run_starts, n_moved = find_runs(old_groups)
        old_groups = old_groups[run_starts]
        self.size[old_groups] -= n_moved
        group_ends = old_groups + self.size[old_groups]
        slots = concat_ranges(group_ends, n_moved)
        split_points = np.repeat(group_ends, n_moved)
        run_starts, sizes = find_runs(keys)
        self.group[suffixes] = np.repeat(slots[run_starts], sizes)
        self.size[slots[run_starts]] = sizes

        current_suffixes = self.order[slots]
        freed_slots = self.slot[suffixes]
        displaced = current_suffixes[self.group[current_suffixes] < split_points]
        freed_slots = freed_slots[freed_slots < split_points]
        self.order[freed_slots], self.slot[displaced] = displaced, freed_slots
        self.order[slots], self.slot[suffixes] = suffixes, slots

    def emit(self, unsorted_slots: list[np.ndarray]) -> np.ndarray:
        """Phase two: in ascending group order, sort each group's members by what follows their common prefix."""
        for slots in reversed(unsorted_slots):
            members = self.order[slots]
            # A member's repeat count is less than its group's size, so the sum never reaches the next group.
            keys = (
                self.group[members] + self.repeats[members]
            ) * self.span + self.slot[self.next[members]]
            members = members[np.argsort(keys)]
            self.order[slots], self.slot[members] = members, slots
        return self.order - self.strings - 1


def build_suffix_arrays(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of the byte strings delimited by ``offsets``, as positions in ``data``."""
    suffix_groups = _SuffixGroups(data, offsets)
    return suffix_groups.emit(suffix_groups.refine())
