"""Counting a word tokenizer's tokens with a finite-state transducer."""

from __future__ import annotations

import json
import re
import unicodedata
from functools import lru_cache

import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.rows import id_and_text, map_rows, text_key
from starmart.llm.vocabulary import byte_of_letter

CHUNK_CHARS = 65_536
#: Entries kept of words' counts, states and fitting pairs; a full table starts anew.
MOST_WORDS = 200_000
MOST_STATES = 150_000
MOST_PAIRS = 400_000

#: Unicode white space. `str.split` also splits at the four separators \x1c-\x1f.
WHITE = ("\t\n\v\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B)))
         + "\u2028\u2029\u202f\u205f\u3000")
#: Stands for the end of a word; no UTF-8 text holds this byte.
END = b"\xff"


class State(dict):
    """A state of a transducer: a dict from byte to (change of the count, next state)."""

    __slots__ = ("transducer", "key")

    def __missing__(self, symbol: int) -> tuple[int, State]:
        step = self[symbol] = self.transducer.step(self.key, symbol)
        return step


class Transducer:
    """Counts the tokens of one word while it reads the word's bytes.

    In byte-pair encoding, the encoding of a prefix ends in the one token
    that fits behind the encoding of what comes before it, and two tokens fit
    if encoding them together gives them back.  So reading a byte changes the
    number of tokens by an amount that depends only on the bytes that may
    still become part of a longer token, and on the tokens that end within
    them.  These are the states; a transition holds the change in the count.
    Transitions are compiled when first met.
    """

    def __init__(self, vocabulary: dict[bytes, int]):
        self.vocabulary = vocabulary
        self.encode = tiktoken.Encoding("words", pat_str=".+", mergeable_ranks=vocabulary,
                                        special_tokens={})._encode_single_piece
        self.prefixes = {token[:i] for token in vocabulary for i in range(1, len(token))}
        self.fitting: dict[tuple[bytes, bytes], bool] = {}
        self.reset()

    def reset(self) -> None:
        self.states: dict[tuple, State] = {}
        self.start = self.state(b"", (None,), (0,))

    def state(self, tail: bytes, last: tuple, counts: tuple) -> State:
        """The state after `tail`: for each place in it, the token that ends there and the
        number of tokens up to there, less the number up to the end."""
        key = (tail, last, counts)
        state = self.states.get(key)
        if state is None:
            state = self.states[key] = State()
            state.transducer, state.key = self, key
        return state

    def count(self, word: bytes) -> int:
        """Tokens of a whole word, which isn't empty."""
        if len(self.states) > MOST_STATES:
            self.reset()
        state, total = self.start, 0
        for byte in word[:-1]:
            change, state = state[byte]
            total += change
        return total + state[word[-1] + 256][0]

    def step(self, key: tuple, symbol: int) -> tuple[int, State]:
        """The transition for a byte, or for a word's last byte, which is given plus 256."""
        tail, last, counts = key
        is_last = symbol >= 256
        read = tail + bytes((symbol % 256,)) + END * is_last
        for i in range(len(tail) + 1):
            token = read[i:]
            if token in self.vocabulary and (last[i] is None or self.fits(last[i], token)):
                break
        change = counts[i] + 1
        if is_last:
            return change, self.start
        last, counts = [*last, token], [*(c - change for c in counts), 0]
        open_at = [i for i in range(len(read)) if read[i:] in self.prefixes] + [len(read)]
        keep = open_at[0]
        for i in {*range(keep, len(read))}.difference(open_at):  # no token can start here
            last[i], counts[i] = b"", 0
        return change, self.state(read[keep:], tuple(last[keep:]), tuple(counts[keep:]))

    def fits(self, left: bytes, right: bytes) -> bool:
        known = self.fitting.get((left, right))
        if known is None:
            if len(self.fitting) > MOST_PAIRS:
                self.fitting.clear()
            pair = self.encode(left + right)
            known = self.fitting[left, right] = (
                len(pair) == 2 and pair[0] == self.vocabulary[left])
        return known


class TokenCounter:
    """Counts the tokens of texts as the tokenizer's own library would."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        letters = byte_of_letter()

        def raw(token: str) -> bytes:
            word_end = token.endswith("</w>")
            return bytes(letters[c] for c in (token[:-4] if word_end else token)) + END * word_end

        added = [t["content"] for t in stored["added_tokens"]]
        self.transducer = Transducer({raw(t): i for t, i in stored["model"]["vocab"].items()
                                      if t not in added})
        self.added = re.compile("(" + "|".join(map(re.escape, added)) + ")")
        split = next(s for s in stored["pre_tokenizer"]["pretokenizers"] if s["type"] == "Split")
        self.pattern = regex.compile(split["pattern"]["Regex"])
        self.words: dict[str, int] = {}

    def count(self, text: str) -> int:
        """Tokens of a text; white space only separates."""
        pieces = (re.split(f"[{WHITE}]+", text) if re.search("[\x1c-\x1f]", text)
                  else text.split())
        words = self.words
        total = 0
        for piece in pieces:
            n = words.get(piece)
            if n is None:
                if len(words) > MOST_WORDS:
                    words.clear()
                n = words[piece] = self.count_piece(piece)
            total += n
        return total

    def count_piece(self, piece: str) -> int:
        """Tokens of a text without white space; added tokens count as one each."""
        if piece.isascii() and piece.isalpha():
            return self.transducer.count(piece.lower().encode())
        total = 0
        for i, part in enumerate(self.added.split(piece)):
            if i % 2:
                total += 1
            else:  # lower-cased letter by letter, so a final sigma isn't special
                plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                total += sum(self.transducer.count(word.encode())
                             for word in self.pattern.findall(plain))
        return total

    def chunk_map(self, chunk: str) -> tuple[str, int | None, str]:
        """What a chunk does to the state before it: (head, count, tail).

        The head ends the word that came in, the tail is the word that goes
        out.  Without white space the whole chunk is head and count is None.
        """
        last = max(map(chunk.rfind, WHITE))
        if last < 0:
            return chunk, None, ""
        first = min(i for i in map(chunk.find, WHITE) if i >= 0)
        return chunk[:first], self.count(chunk[first:last]), chunk[last + 1:]

    def compose(self, a: tuple, b: tuple) -> tuple:
        """One map that does what `a` and then `b` do; grouping doesn't matter."""
        if a[1] is None:
            return a[0] + b[0], b[1], b[2]
        if b[1] is None:
            return a[0], a[1], a[2] + b[0]
        return a[0], a[1] + self.count(a[2] + b[0]) + b[1], b[2]

    def scan(self, maps: list[tuple]) -> int:
        """Tokens of a text from its chunks' maps, composed in pairs, level by level."""
        while len(maps) > 1:
            maps = [self.compose(*maps[i:i + 2]) if i + 1 < len(maps) else maps[i]
                    for i in range(0, len(maps), 2)]
        head, count, tail = maps[0]
        return self.count(head) + (count or 0) + self.count(tail)


@lru_cache(maxsize=2)
def load_counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id",
                 text_col: str = "text", chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """Bytes and tokens of every row's whole text: (doc_id, n_bytes, n_tokens).

    A text longer than `chunk_chars` is read in chunks, in parallel.  What a
    chunk does to the reader's state is a small map, and the maps compose.

    Null and empty texts have no tokens.  Repeated rows and rows without an
    id each give a row.
    """
    texts = id_and_text(docs, id_col, text_col)
    is_long = F.length("text") > chunk_chars
    size = F.octet_length("text").cast("long").alias("n_bytes")
    id_type = texts.schema["doc_id"].dataType.simpleString()

    def count_whole():
        count = load_counter(tokenizer_path).count
        return lambda doc_id, n_bytes, text: (doc_id, n_bytes, count(text))

    def read_chunks():
        chunk_map = load_counter(tokenizer_path).chunk_map
        return lambda key, chunk, part: (key, chunk, *chunk_map(part))

    def join_chunks():
        scan = load_counter(tokenizer_path).scan
        return lambda key, maps: (key, scan([(m["head"], m["n"], m["tail"]) for m in maps]))

    whole = map_rows(texts.where(~is_long).select("doc_id", size, "text"), count_whole,
                     f"doc_id {id_type}, n_bytes bigint, n_tokens bigint")
    long = texts.where(is_long).withColumn("key", text_key(F.col("text")))
    chunks = (long.groupBy("key").agg(F.first("text").alias("text"))
              .withColumn("chunk", F.explode(F.sequence(
                  F.lit(0).cast("long"), F.expr(f"(length(text) - 1) div {chunk_chars}"))))
              .select("key", "chunk", F.col("text").substr(
                  (F.col("chunk") * chunk_chars + 1).cast("int"), F.lit(chunk_chars))))
    maps = map_rows(chunks, read_chunks,
                    "key binary, chunk bigint, head string, n bigint, tail string")
    counted = map_rows(maps.groupBy("key").agg(F.array_sort(
        F.collect_list(F.struct("chunk", "head", "n", "tail"))).alias("maps")),
        join_chunks, "key binary, n_tokens bigint")
    return whole.unionByName(long.select("doc_id", size, "key").join(counted, "key").drop("key"))
