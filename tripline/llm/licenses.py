"""Find licence phrases and notices in texts, also shortened or slightly changed ones."""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tripline.llm.arrow import with_text_columns

# Phrases that name a licence, as the words that follow each other.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Opening words of the notices that the licences themselves ask to be kept.
NOTICES = {
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction including without limitation the rights "
    "to use copy modify merge publish distribute sublicense and or sell copies of the software",
    "apache-2": "licensed under the apache license version 2 0 the license you may not use this file except in compliance "
    "with the license you may obtain a copy of the license at",
    "gpl-2": "licensed under the gnu general public license version 2",
    "gpl-3": "licensed under the gnu general public license version 3",
    "gpl": "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
    "public license as published by the free software foundation",
    "lgpl": "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general "
    "public license as published by the free software foundation",
    "agpl": "this program is free software you can redistribute it and or modify it under the terms of the gnu affero general "
    "public license as published by the free software foundation",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided that "
    "the following conditions are met",
    "isc": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
    "granted provided that the above copyright notice and this permission notice appear in all copies",
    "mpl-2": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "cc-by": "this work is licensed under a creative commons attribution international license",
    "cc-by-sa": "this work is licensed under a creative commons attribution sharealike international license",
    "cc-by-nd": "this work is licensed under a creative commons attribution noderivatives international license",
    "cc-by-nc": "this work is licensed under a creative commons attribution noncommercial international license",
    "cc-by-nc-sa": "this work is licensed under a creative commons attribution noncommercial sharealike international license",
    "cc-by-nc-nd": "this work is licensed under a creative commons attribution noncommercial noderivatives international license",
    "unlicense": "this is free and unencumbered software released into the public domain",
}

# Words that tell a licence from others with nearly the same notice; a span without them doesn't name it.
NC, SA, ND = "non ?commercial", "share ?alike", "no ?deriv[a-z]*"
TELLING = {
    "apache-2": r"apache license v(ersion )?2\b",
    "gpl-2": r"gnu general public license v(ersion )?2\b",
    "gpl-3": r"gnu general public license v(ersion )?3\b",
    "gpl": r"gnu general public license\b",
    "lgpl": r"gnu (lesser|library) general public license\b",
    "agpl": r"gnu affero general public license\b",
    "isc": r"granted provided that\b",
    "mpl-2": r"mozilla public license v(ersion)? ?2\b",
    "cc-by": rf"attribution\b(?! ({NC}|{SA}|{ND})\b)",
    "cc-by-sa": rf"attribution {SA}\b",
    "cc-by-nd": rf"attribution {ND}\b",
    "cc-by-nc": rf"attribution {NC}\b(?! ({SA}|{ND})\b)",
    "cc-by-nc-sa": rf"attribution {NC} {SA}\b",
    "cc-by-nc-nd": rf"attribution {NC} {ND}\b",
}
# Words after a span in which its telling words may end.
WORDS_AFTER = 4

# Matches of fewer words say nothing about a notice; a longer break than this many words ends a span.
SHORTEST_MATCH, LONGEST_BREAK = 4, 20
# Share of a notice that a span must cover to name the licence.
NAMED_FROM = 0.6

# Every byte that isn't part of a word becomes a blank, A-Z lower case. Bytes of other alphabets belong to words.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


def text_words(text: str) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(WORD_BYTES).split()


def names_licence(label: str, words: list[bytes], first: int, last: int, covered: float) -> bool:
    """Whether the span from ``first`` to ``last`` covers enough of the notice, and the words that tell the licence from others."""
    if covered < NAMED_FROM:
        return False
    stretch = b" ".join(words[first : last + 1 + WORDS_AFTER]).decode("utf-8", "replace")
    return re.search(TELLING.get(label, ""), stretch) is not None


@dataclass
class State:
    """All word runs that end at the same places of the templates; ``length`` is that of the longest."""

    length: int
    link: int = -1
    next: dict[bytes, int] = field(default_factory=dict)
    ends: dict[int, int] = field(default_factory=dict)  # template: its first place where these runs end
    phrases: list[int] = field(default_factory=list)  # phrase templates that these runs end with


class TemplateAutomaton:
    """Suffix automaton of several templates: accepts every run of words that stands in any of them."""

    def __init__(self, templates: list[list[bytes]], phrases: int):
        self.states = [State(0)]
        self.templates = templates
        last_of = []
        for t, words in enumerate(templates):
            last = 0
            for at, word in enumerate(words):
                last = self._append(last, word)
                self.states[last].ends.setdefault(t, at)
            last_of.append(last)
        by_length = sorted(range(1, len(self.states)), key=lambda s: self.states[s].length)
        for s in reversed(by_length):  # where a run ends, its endings do too
            above = self.states[self.states[s].link]
            for t, at in self.states[s].ends.items():
                above.ends[t] = min(at, above.ends.get(t, at))
        for t in range(phrases):
            self.states[last_of[t]].phrases.append(t)
        for s in by_length:
            self.states[s].phrases += self.states[self.states[s].link].phrases

    def _split(self, of: int, word: bytes, length: int) -> int:
        """The state that ``word`` leads to from ``of``, reduced to runs of ``length`` words at most."""
        old = self.states[of].next[word]
        if self.states[old].length == length:
            return old
        new = len(self.states)
        self.states.append(State(length, self.states[old].link, dict(self.states[old].next)))
        self.states[old].link = new
        while of != -1 and self.states[of].next.get(word) == old:
            self.states[of].next[word] = new
            of = self.states[of].link
        return new

    def _append(self, last: int, word: bytes) -> int:
        length = self.states[last].length + 1
        if word in self.states[last].next:
            return self._split(last, word, length)
        new, of = len(self.states), last
        self.states.append(State(length))
        while of != -1 and word not in self.states[of].next:
            self.states[of].next[word] = new
            of = self.states[of].link
        self.states[new].link = 0 if of == -1 else self._split(of, word, self.states[of].length + 1)
        return new

    def matches(self, words: list[bytes]) -> tuple[list[tuple[int, int]], list[tuple[int, int, int]]]:
        """Places of phrases as (template, start), and the longest matches as (end, length, state) of SHORTEST_MATCH words or more.

        For each word, the automaton holds the longest run that ends there and
        stands in a template (its matching statistic).
        """
        nexts, links = [s.next for s in self.states], [s.link for s in self.states]
        lengths, phrases = [s.length for s in self.states], [s.phrases for s in self.states]
        places, longest, state, length = [], [], 0, 0
        for at, word in enumerate(words):
            to = nexts[state].get(word)
            if to is None:
                if length >= SHORTEST_MATCH:
                    longest.append((at - 1, length, state))
                while to is None and state:
                    state = links[state]
                    to = nexts[state].get(word)
                    length = lengths[state]
                if to is None:
                    length = 0
                    continue
            state = to
            length += 1
            for t in phrases[state]:
                if len(self.templates[t]) <= length:
                    places.append((t, at + 1 - len(self.templates[t])))
        if length >= SHORTEST_MATCH:
            longest.append((len(words) - 1, length, state))
        return places, longest

    def spans(self, longest: list[tuple[int, int, int]]) -> list[tuple[int, int, int, float]]:
        """Chain matches that follow each other in text and template: (template, first word, last word, share covered).

        A match goes to the chain after which it stands as far in the text as in
        the template. One that mostly repeats what each chain has covered begins a new chain.
        """
        out: list[tuple[int, int, int, float]] = []
        open_: dict[int, list[list[int]]] = {}  # template: chains of first and last word, last place in the template, words covered

        def close(t: int, chains: list[list[int]]) -> None:
            out.extend((t, first, last, covered / len(self.templates[t])) for first, last, _, covered in chains)

        for end, length, state in longest:
            start = end + 1 - length
            for t, place in self.states[state].ends.items():
                chains = open_.setdefault(t, [])
                if chains and any(start - c[1] > LONGEST_BREAK for c in chains):
                    close(t, [c for c in chains if start - c[1] > LONGEST_BREAK])
                    chains[:] = [c for c in chains if start - c[1] <= LONGEST_BREAK]
                follows = [c for c in chains if 2 * min(place - c[2], end - c[1]) > min(length, end - c[1])]
                if follows:
                    chain = min(follows, key=lambda c: abs((place - c[2]) - (end - c[1])))
                    chain[3] += min(place - chain[2], end - chain[1], length)
                    chain[1:3] = end, place
                else:
                    chains.append([start, end, place, length])
        for t, chains in open_.items():
            close(t, chains)
        return out


PLACE = T.StructType([T.StructField("label", T.StringType()), T.StructField("word", T.LongType())])
SPAN = T.StructType(
    [
        T.StructField("label", T.StringType()),
        T.StructField("first_word", T.LongType()),
        T.StructField("last_word", T.LongType()),
        T.StructField("covered", T.DoubleType()),
        T.StructField("named", T.BooleanType()),
    ]
)
FOUND = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("phrases", T.ArrayType(PLACE)),
        T.StructField("spans", T.ArrayType(SPAN)),
    ]
)


def scan_licenses(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``n_words``, ``phrases`` and ``spans`` to the columns ``keep`` (all by default).

    ``phrases`` has a row for every place of one of PHRASES, with its first word's
    position. ``spans`` has every stretch that names a licence, and for other notices
    that a run of words points to the best one, with the share of the notice it covers. Each text is read once, whole,
    against one automaton of all templates. A null or empty text has no words and empty arrays.
    """
    labels = [*PHRASES.values(), *NOTICES]

    def start():
        automaton = TemplateAutomaton([text_words(x) for x in (*PHRASES, *NOTICES.values())], len(PHRASES))

        def work(texts: list[str]) -> list:
            counts, phrases, spans = [], [], []
            for body in texts:
                words = text_words(body)
                places, longest = automaton.matches(words)
                by_label: dict[str, list[tuple]] = {}
                for t, first, last, covered in automaton.spans(longest):
                    if t >= len(PHRASES):
                        named = names_licence(labels[t], words, first, last, covered)
                        by_label.setdefault(labels[t], []).append((first, last, covered, named))
                counts.append(len(words))
                phrases.append([{"label": labels[t], "word": at} for t, at in places])
                spans.append([])
                for label, all_ in sorted(by_label.items()):
                    for span in sorted(s for s in all_ if s[3]) or [max(all_, key=lambda s: s[2])]:
                        spans[-1].append(dict(zip(SPAN.names, (label, *span))))
            return [counts, phrases, spans]

        return work

    return with_text_columns(docs, text, FOUND, start, keep or docs.columns)
