"""Suffix arrays by induced sorting, and permuted common prefixes, on numpy arrays."""

from __future__ import annotations

import numpy as np

from modelyard.llm.blocks import BYTE_VALUES, span_hashes


def _smaller(text: np.ndarray) -> np.ndarray:
    """True for suffixes smaller than the one a byte later; the last suffix is larger than the empty one."""
    n = len(text)
    smaller = np.zeros(n, bool)
    smaller[:-1] = text[:-1] < text[1:]
    same = np.flatnonzero(text[:-1] == text[1:])
    if len(same):  # a run of one letter is as the end of the run
        last = np.flatnonzero(np.append(np.diff(same) != 1, True))
        smaller[same] = smaller[np.repeat(same[last] + 1, np.diff(np.append(-1, last)))]
    return smaller


def _induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """The order of all suffixes that follows from the order of the leftmost smaller ones.

    A bucket holds the suffixes that begin with one byte: first the larger, then the
    smaller ones.  A sweep up places every larger suffix when the suffix after it is
    met; a sweep down does so for the smaller ones.  A whole bucket is swept at once.
    """
    n = len(text)
    counts = np.bincount(text, minlength=256)
    starts = np.cumsum(counts) - counts
    order = np.empty(n, np.int32)
    heads = starts.copy()
    order[heads[text[-1]]] = n - 1
    heads[text[-1]] += 1
    seeds = np.searchsorted(text[leftmost], np.arange(257))

    def send(suffixes: np.ndarray, ends: np.ndarray, step: int, wanted: bool) -> None:
        before = suffixes[suffixes > 0] - 1
        before = before[smaller[before] == wanted]
        letters = text[before]
        by = np.argsort(letters, kind="stable")
        letters, before = letters[by], before[by]
        sent = np.bincount(letters, minlength=256)
        place = np.arange(len(before)) - (np.cumsum(sent) - sent)[letters]
        order[ends[letters] + step * place - (step < 0)] = before
        ends += step * sent

    used = np.flatnonzero(counts)
    for letter in used:
        done = starts[letter]
        while done < heads[letter]:
            until = heads[letter]
            send(order[done:until], heads, 1, False)
            done = until
        send(leftmost[seeds[letter]: seeds[letter + 1]], heads, 1, False)
    tails = starts + counts
    for letter in used[::-1]:
        done = starts[letter] + counts[letter]
        while tails[letter] < done:
            until = tails[letter]
            send(order[until:done][::-1], tails, -1, True)
            done = until
        send(order[starts[letter]: heads[letter]][::-1], tails, -1, True)
    return order


def _order_names(names: np.ndarray) -> np.ndarray:
    """The order of the suffixes of the shortened text, whose letters are names of substrings.

    The alphabet is as wide as the text here, so each level of the recursion joins
    neighbouring names to names of twice the length, until all suffixes differ.
    """
    n, reach = len(names), 1
    counts = np.bincount(names)
    ranks = (np.cumsum(counts) - counts)[names]  # how many suffixes are smaller for certain
    open_ = np.flatnonzero(counts[names] > 1)
    while len(open_):
        after = np.where(open_ + reach < n, ranks[np.minimum(open_ + reach, n - 1)] + 1, 0)
        keys = ranks[open_] << 32 | after
        by = np.argsort(keys)
        open_, keys = open_[by], keys[by]
        places = np.arange(len(keys))
        new = np.append(True, keys[1:] != keys[:-1])
        group = np.append(True, keys[1:] >> 32 != keys[:-1] >> 32)
        ranks[open_] = (keys >> 32) + np.maximum.accumulate(np.where(new, places, 0)) \
            - np.maximum.accumulate(np.where(group, places, 0))
        open_ = open_[~(new & np.append(new[1:], True))]  # those that still equal another
        reach *= 2
    order = np.empty(n, np.int64)
    order[ranks] = np.arange(n)
    return order


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of a byte array, in their sorted order."""
    n = len(text)
    if n < 2:
        return np.arange(n, dtype=np.int32)
    smaller = _smaller(text)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(leftmost) > 1:
        first = _induce(text, smaller, leftmost[np.argsort(text[leftmost], kind="stable")])
        number = np.full(n, -1, np.int64)
        number[leftmost] = np.arange(len(leftmost))
        ordered = number[first]
        ordered = ordered[ordered >= 0]  # the leftmost smaller substrings, sorted
        substrings = span_hashes(BYTE_VALUES[text], leftmost, np.append(leftmost[1:] + 1, n))
        differ = substrings[ordered[1:]] != substrings[ordered[:-1]]
        last = len(leftmost) - 1  # reaches the end of the text and so equals no other
        differ |= (ordered[1:] == last) | (ordered[:-1] == last)
        names = np.empty(len(leftmost), np.int64)
        names[ordered] = np.cumsum(np.append(0, differ))
        leftmost = leftmost[ordered if differ.all() else _order_names(names)]
    return _induce(text, smaller, leftmost)


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each position of the text, how many bytes its suffix shares with the one sorted before it.

    Where both suffixes follow the same byte, the value is that of the position before,
    less one; only the other positions are compared, eight bytes at a time.
    """
    n = len(text)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    follows = np.zeros(n, bool)
    follows[1:] = (before[1:] > 0) & (text[:-1] == text[before[1:] - 1])
    own = np.flatnonzero(~follows & (before >= 0))
    padded = np.concatenate([text, np.zeros(16, np.uint8)])
    eight = np.ndarray(n + 8, "<u8", padded, strides=(1,))
    shared = np.zeros(n, np.int64)
    a, b, reach = own, before[own], 0
    while len(a):
        differ = eight[a + reach] ^ eight[b + reach]
        ended = (differ != 0) | (np.maximum(a, b) + reach + 8 > n)
        if ended.any():
            bits = differ[ended]
            low = bits & (~bits + np.uint64(1))
            equal = np.where(bits == 0, 8, np.log2(np.maximum(low, np.uint64(1)).astype(float)).astype(np.int64) // 8)
            shared[a[ended]] = np.minimum(reach + equal, n - np.maximum(a[ended], b[ended]))
            a, b = a[~ended], b[~ended]
        reach += 8
    places = np.arange(n)
    source = np.maximum.accumulate(np.where(follows, 0, places))
    return shared[source] - (places - source)


def repeated_starts(text: np.ndarray, length: int) -> np.ndarray:
    """True where a string of ``length`` bytes begins that also begins elsewhere in the text."""
    order = suffix_array(text)
    long = common_prefixes(text, order) >= length
    found = long.copy()
    found[order[:-1]] |= long[order[1:]]
    return found
