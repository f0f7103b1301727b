"""Groups of spelling variants: words that differ by one letter, led by the commoner one.

A word with one letter changed, left out or added still has its first or its second half
intact. So every word meets the words that share its first half, and, read backwards,
those that share its last. Words that meet are put into an FM-index: all of them
in one text between delimiters, with the places of that text sorted by what stands
before them, so that each string of letters is an interval of ranks. A word is
looked up by matching its intact half letter by letter and going on over
the other half with one error allowed. The two readings make the index bidirectional: one
search goes right from the first half, the other left from the last.
A group of any size costs time in proportion to its size, because
words with a common beginning share their intervals.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herald.sources.tables import pin

LETTERS = "[a-zÀ-ÿ]+"
#: Words that are put into one index, give or take one group.
INDEXED = 60_000
#: Larger groups are cut into blocks of about this many words; each word of the group is looked up in all of them.
BLOCK = 30_000
_FOUND = "word string, near string, n bigint"


class WordIndex:
    """An FM-index over delimited words.

    ``fields`` separates the words into vocabularies with delimiters of their own. Words
    that aren't ``listed`` can be looked up but not found. Rows
    of the index are places in the text, sorted by the letters before them.
    """

    def __init__(self, words: list[str], fields: np.ndarray, listed: np.ndarray):
        self.sizes = np.fromiter(map(len, words), np.int64, len(words))
        self.starts = np.cumsum(self.sizes + 2) - self.sizes - 2
        self.fields = np.unique(fields, return_inverse=True)[1]
        self.delimiters = int(self.fields.max()) + 2
        letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        alphabet, codes = np.unique(letters, return_inverse=True)
        self.symbols = self.delimiters + len(alphabet)
        self.text = np.repeat(np.where(listed, self.fields, self.delimiters - 1), self.sizes + 2)
        inside = np.ones(len(self.text), bool)
        inside[self.starts] = inside[self.starts + self.sizes + 1] = False
        self.text[inside] = codes + self.delimiters
        self.length = len(self.text)

        rank, seen = np.roll(self.text, 1), 1
        while seen < self.sizes.max() + 2:  # twice as many letters each time
            rank = np.unique(rank * (self.length + 1) + np.roll(rank, seen), return_inverse=True)[1]
            seen *= 2
        self.places = np.argsort(rank, kind="stable")
        self.following = self.text[self.places]
        self.steps = np.sort(self.following * self.length + np.arange(self.length))

    def symbol(self, word: np.ndarray, place: int | np.ndarray) -> np.ndarray:
        """The letter at ``place`` of each word, or the delimiter behind its last."""
        return np.where(place == self.sizes[word], self.fields[word], self.text[self.starts[word] + 1 + place])

    def extend(self, rows: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Where an interval's bound moves when ``symbols`` are added to its string."""
        return np.searchsorted(self.steps, symbols * self.length + rows)

    def _branches(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
        """Each interval with every letter that follows it: number of the interval, letter, new bounds."""
        first, one, which = np.unique(low, return_index=True, return_inverse=True)
        last = high[one]
        width = last - first
        rows = np.repeat(first - np.cumsum(width) + width, width) + np.arange(width.sum())
        pairs = np.unique(np.repeat(np.arange(len(first)), width) * self.symbols + self.following[rows])
        group, letter = pairs // self.symbols, pairs % self.symbols
        group, letter = group[letter >= self.delimiters], letter[letter >= self.delimiters]
        new_low, new_high = self.extend(first[group], letter), self.extend(last[group], letter)
        count = np.bincount(group, minlength=len(first))
        begin = np.cumsum(count) - count
        mine = count[which]
        at = np.repeat(begin[which] - np.cumsum(mine) + mine, mine) + np.arange(mine.sum())
        return np.repeat(np.arange(len(low)), mine), letter[at], new_low[at], new_high[at]

    def _finish(self, word: np.ndarray, place: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Match the rest of each word exactly, its end included: the words looked up and those found."""
        found = []
        while len(word):
            symbol = self.symbol(word, place)
            low, high = self.extend(low, symbol), self.extend(high, symbol)
            some = low < high
            ended = some & (place == self.sizes[word])
            found.append((word[ended], np.searchsorted(self.starts, self.places[low[ended]] - 1, side="right") - 1))
            some &= ~ended
            word, place, low, high = word[some], place[some] + 1, low[some], high[some]
        return tuple(np.concatenate([f[k] for f in found] or [np.zeros(0, np.int64)]) for k in (0, 1))

    def near(self, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of numbers: each of ``word`` with the indexed words of its vocabulary that have one letter
        changed or one more, both in the second half."""
        low = self.extend(np.zeros(len(word), np.int64), self.fields[word])
        high = self.extend(np.full(len(word), self.length), self.fields[word])
        found = []
        for place in range(int(self.sizes[word].max(initial=0)) + 1):
            late = np.flatnonzero(place >= self.sizes[word] // 2)
            which, letter, new_low, new_high = self._branches(low[late], high[late])
            which = late[which]
            # An added letter that equals the next one is found as added behind it.
            other = letter != self.symbol(word[which], place)
            which, new_low, new_high = which[other], new_low[other], new_high[other]
            changed = place < self.sizes[word[which]]
            found.append(self._finish(
                np.concatenate([word[which], word[which[changed]]]), np.repeat([place, place + 1], [len(which), changed.sum()]),
                np.concatenate([new_low, new_low[changed]]), np.concatenate([new_high, new_high[changed]])))
            symbol = self.symbol(word, place)
            low, high = self.extend(low, symbol), self.extend(high, symbol)
            on = (low < high) & (place < self.sizes[word])
            word, low, high = word[on], low[on], high[on]
        return tuple(np.concatenate([f[k] for f in found]) for k in (0, 1))


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Whole groups of rows with equal ``meeting``, about ``INDEXED`` rows at a time."""
    held, count = [], 0
    for batch in batches:
        keys = batch.column("meeting").to_numpy()
        if count >= INDEXED and len(keys):
            last = held[-1].column("meeting")[-1].as_py()
            fresh = int(np.argmax(keys != last)) if (keys != last).any() else len(keys)
            held.append(batch.slice(0, fresh))
            if fresh < len(keys):
                yield pa.Table.from_batches(held)
                held, count, batch = [], 0, batch.slice(fresh)
            else:
                continue
        if len(batch):
            held.append(batch)
            count += len(batch)
    if held:
        yield pa.Table.from_batches(held)


def _look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in _chunks(batches):
        words, counts = table["read"].to_pylist(), table["n"].to_numpy()
        fields, asks, listed = (table[c].to_numpy() for c in ("field", "asks", "listed"))
        index = WordIndex(words, fields, listed)
        one, two = index.near(np.flatnonzero(asks))
        backwards = fields[one] % 2 == 1
        # What the first halves share was found in the other reading.
        keep = np.ones(len(one), bool)
        for k in np.flatnonzero(backwards):
            a, b = words[one[k]], words[two[k]]
            half = len(a) // 2
            keep[k] = a[::-1][:half] != b[::-1][:half]
        one, two, backwards = one[keep], two[keep], backwards[keep]
        turn = lambda numbers: [words[i][::-1] if b else words[i] for i, b in zip(numbers.tolist(), backwards.tolist())]
        a, b = turn(one), turn(two)
        # A changed letter is found from both sides, an added one only from the shorter word.
        longer = np.flatnonzero(index.sizes[two] > index.sizes[one]).tolist()
        yield pa.RecordBatch.from_arrays([
            pa.array(a + [b[k] for k in longer], pa.string()), pa.array(b + [a[k] for k in longer], pa.string()),
            pa.array(np.concatenate([counts[two], counts[one[longer]]]), pa.int64())], ["word", "near", "n"])


def near_words(vocabulary: DataFrame, least_length: int) -> DataFrame:
    """``word, near, n``: every pair of words one letter apart, both ways round, with the count of ``near``."""
    # Words of equal length meet under that length, others under that of the shorter one.
    readings = F.explode(F.array(*(F.struct(F.lit(k).alias("back"), F.lit(less).alias("less")) for k in (0, 1) for less in (0, 1))))
    rows = vocabulary.select("word", "n", readings.alias("r")).select(
        "n", F.when(F.col("r.back") == 1, F.reverse("word")).otherwise(F.col("word")).alias("read"),
        (F.length("word") - F.col("r.less")).alias("size"), (F.col("r.less") == 0).alias("asks"), F.col("r.back").alias("back"))
    rows = rows.filter(F.col("size") >= least_length).withColumn(
        "half", F.xxhash64("back", "size", F.expr("left(read, size div 2)")))
    large = rows.groupBy("half").count().filter(F.col("count") > BLOCK).select("half", F.ceil(F.col("count") / BLOCK).alias("blocks"))
    rows = rows.join(large, "half", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1))).withColumn(
        "mine", F.pmod(F.xxhash64("read"), F.col("blocks")))
    every = F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)
    rows = rows.withColumn("block", F.explode(F.when(F.col("asks"), every).otherwise(F.array("mine"))))
    rows = rows.select(F.xxhash64("half", "block").alias("meeting"), "read", "n", "asks", (F.col("block") == F.col("mine")).alias("listed"),
                       ((F.col("block") * 2**20 + F.least("size", F.lit(2**20 - 1))) * 2 + F.col("back")).alias("field"))
    return rows.repartition("meeting").sortWithinPartitions("meeting").mapInArrow(_look_up, _FOUND)


def roots(forms: DataFrame) -> DataFrame:
    """``word, root``: the end of the chain that leads from each word over ``form``; every round doubles the steps taken."""
    steps = pin(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        steps = pin(steps.join(onward, "root", "left").select("word", F.coalesce("onward", "root").alias("root"),
                                                              F.col("onward").isNotNull().alias("moved")), "roots")
        if steps.filter("moved").isEmpty():
            return steps.select("word", "root")
        steps = steps.select("word", "root")


def spelling_variants(documents: DataFrame, least_length: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of ``text`` that is long and common enough.

    Words are runs of Latin letters, in lower case as far as they are ASCII. ``n`` counts a word's occurrences,
    ``n_near`` the words one letter away. ``form`` is the commonest of these (a tie: the first in code-point order),
    if it is at least ``ratio`` times as common as the word; ``root`` is where the forms lead, or
    the word itself. Null and empty texts have no words. Other columns don't matter, and repeated rows count each time.
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2, so that forms never lead in a circle")
    text = F.translate("text", ascii_uppercase, ascii_lowercase)
    words = documents.select(F.explode(F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0))).alias("word"))
    vocabulary = pin(words.filter(F.length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter(
        F.col("n") >= least_count), "vocabulary")
    near = near_words(vocabulary, least_length).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("n")).alias("less"), "near")).alias("first"))
    common = -F.col("first.less") >= F.col("n") * ratio
    words = pin(vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(common, F.col("first.near")).alias("form"), F.when(common, -F.col("first.less")).alias("form_n")), "forms")
    return words.join(roots(words.filter("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
