"""Personal data in text: fixed patterns, and a model for other ways of writing it.

The patterns find e-mail addresses, IP addresses, card numbers and
international phone numbers. A conditional random field over word shapes, trained
from the labelled lines below, adds what they miss: national phone numbers,
spelled-out at signs, spaced addresses. All kinds hold a digit or an at sign, so
the model reads the words around those.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from leadscope.llm.crf import ShapeCrf, train
from leadscope.llm.spans import Span, report_spans
from leadscope.llm.tables import documents

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, *(f"{kind}_like" for kind in BASE_KINDS))
CONTEXT = 4
#: Words, padding included, that the model reads at once; a longer run is read alone.
WORDS_AT_ONCE = 16_384
OTHER = "other"

# Labelled lines for the model, made up for it: personal data stands as [kind text].
LABELLED = """
Write to [email anna.lee@example.org] for the minutes
Her address is [email j_smith(at)example.com] since May
contact [email mark.o@dept.example.edu] or visit us
send it to [email sales[at]example.net] today
mail [email first.last(at)mail.example.org] with questions
reply to [email team(at)example.com] before noon
ask [email k.wood(at)sub.example.net] for the key
mail [email info{at}example.org] or call
his address [email tom-b[at]lab.example.edu] is new
the host [ip 10.20.30.40] did not answer
login from [ip 192.0.2.17] at noon
blocked [ip 198 . 51 . 100 . 7] again
ping [ip 203.0.113.9] failed twice
charge card [card 4000 1234 5678 9010] for the order
paid with [card 5100-2222-3333-4444] last week
the number [card 4000123456789010] was declined
card [card 3700 123456 78901] expires soon
Call [phone +1 (212) 555-0142] after six
phone [phone (212) 555-0187] or write
ring [phone 212-555-0133] for details
my mobile is [phone 555-0199] now
call [phone +44 20 7946 0958] in London
reach us on [phone 212.555.0171] any day
fax [phone (030) 555-0126] is off
tel [phone 0171 555 0148] from abroad
text [phone 07911 555014] for a reply
Call me on [phone 01632 960158] tonight
mobile: [phone 07700 555 012] or mail
office [phone 020 7946 0321] until five
phone [phone 030-5550126] in Berlin
dial [phone 555-0142] and wait
or call [phone 07911 555017]
home [phone (212) 555-0164]
call [phone (0171) 5550148] at home
Licensed under version 2.0 of the terms
Licensed under CC BY-NC 4.0.
General Public License, version 3.
the years 1998 and 2004 were wet
it rose from 12.5 to 13.75 percent
on 12/05/2021 we met at 10:30
the meeting of 2021-05-12 was short
see section 4.2.1 on page 17
about 1,250,000 people live there
it costs 19.99 or 24.50 with tax
password=4f3a9b1c2d set in the file
token = "9f8e7d6c5b4a39281706" was found
key AKIAEXAMPLE1234 is old
release 1.2.3 fixes 14 faults
chapters 3 to 12 cover it
room 204 on floor 2
order 20210512 has 3 parts
a 5 - 3 win in 1954
the ratio is 3:2 for 100 trials
@home and @work are tags
follow @example for news
we saw 400 of 12000 birds
J. Hist. 12 (1987), 200-215, 230-241.
pages 15-28, 31-44 and 100-119
between 1990-1995 and 2001-2004
the lines 120-135, 140-152 are new
from 10000 to 250000 units a year
Phys. Rev. 47, 777-780 (1935)
ISBN 978-0-00-000000-2 is out of print
invoice 48213 90417 was paid
parts 77120 41385 and 20916 are in stock
postcode 10115 Berlin has 30000 people
in 2019 12500 people came
grid reference 512300 180400 on the map
meet us (at) the station at 9
population 45200 in 2010 and 48100 in 2020
""".strip().splitlines()

_MARKED = re.compile(r"\[(email|ip|card|phone) (.+?)\](?= |$)")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_SIGN = re.compile(r"[0-9@]|[(\[]at[)\]]")
_DIGIT = re.compile(r"[0-9]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_LETTERS = frozenset(
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
)
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TRIM = ".,;:!?\"'"


def passes_luhn(digits: str) -> bool:
    """The check-digit rule of payment cards."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def emails(text: str) -> list[Span]:
    """Addresses, found from their at signs, so that long runs of letters cost one pass."""
    spans, free = [], 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > free and text[start - 1] in _LOCAL_LETTERS:
            start -= 1
        if start < m.start():
            spans.append(("email", start, m.end()))
            free = m.end()
    return spans


def base_spans(text: str) -> list[Span]:
    """Leftmost non-overlapping matches per kind; those that break the kind's rule are dropped."""
    spans = emails(text) if "@" in text else []
    if not _DIGIT.search(text):
        return spans
    for m in _IP.finditer(text):
        parts = [part.lstrip("0") for part in m[0].split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            spans.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append(("card", *m.span()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= sum(map(str.isdigit, m[0])) <= 15:
                spans.append(("phone", *m.span()))
    return spans


def train_model(lines: list[str] = LABELLED) -> ShapeCrf:
    """Fit the field to lines in which personal data stands as ``[kind text]``."""
    texts, labels = [], []
    for line in lines:
        words, tags, at = [], [], 0
        for m in [*_MARKED.finditer(line), None]:
            plain = _WORD.findall(line[at : m.start() if m else len(line)])
            marked = _WORD.findall(m[2]) if m else []
            words += plain + marked
            tags += [OTHER] * len(plain) + [m[1] if m else OTHER] * len(marked)
            at = m.end() if m else at
        texts.append(words)
        labels.append(tags)
    return train(texts, labels, (OTHER, *BASE_KINDS))


def _windows(text: str) -> list[list[re.Match]]:
    """Runs of words within ``CONTEXT`` words of a digit or an at sign."""
    words = list(_WORD.finditer(text))
    runs: list[list[re.Match]] = []
    reached = 0
    for n, word in enumerate(words):
        if _SIGN.search(word[0]):
            start = max(n - CONTEXT, 0)
            if start > reached or not runs:
                runs.append([])
                reached = start
            runs[-1] += words[reached : n + CONTEXT + 1]
            reached = min(n + CONTEXT + 1, len(words))
    return runs


def _plausible(kind: str, found: str) -> bool:
    """Whether a find obeys the rules that its kind has in any way of writing."""
    numbers = re.findall(r"[0-9]+", found)
    digits = "".join(numbers)
    if kind == "ip":
        return len(numbers) == 4 and all(len(n) <= 3 and int(n) <= 255 for n in numbers)
    if kind == "card":
        return 12 <= len(digits) <= 19 and passes_luhn(digits)
    if kind == "phone":
        return 7 <= len(digits) <= 15
    return "." in found and bool(_SIGN.search(found))


def model_spans(model: ShapeCrf, texts: list[str], taken: list[list[Span]]) -> list[list[Span]]:
    """What the model finds in each text beside the spans already ``taken``."""
    runs = [(n, run) for n, t in enumerate(texts) if _SIGN.search(t) for run in _windows(t)]
    runs.sort(key=lambda r: len(r[1]))
    spans: list[list[Span]] = [[] for _ in texts]
    done = 0
    while done < len(runs):
        # Runs are padded to the longest of their batch, the last one.
        end = done + 1
        while end < len(runs) and (end + 1 - done) * len(runs[end][1]) <= WORDS_AT_ONCE:
            end += 1
        batch, done = runs[done:end], end
        tagged = model.decode([[w[0] for w in run] for _, run in batch])
        for (n, run), tags in zip(batch, tagged):
            at = 0
            while at < len(run):
                end = at + 1
                while end < len(run) and tags[end] == tags[at]:
                    end += 1
                if tags[at] != OTHER:
                    start, stop = run[at].start(), run[end - 1].end()
                    stop -= len(texts[n][start:stop]) - len(texts[n][start:stop].rstrip(_TRIM))
                    free = all(stop <= a or b <= start for _, a, b in taken[n])
                    if free and _plausible(tags[at], texts[n][start:stop]):
                        spans[n].append((f"{tags[at]}_like", start, stop))
                at = end
    return spans


def find_personal_data(docs: DataFrame, model: ShapeCrf | None = None) -> DataFrame:
    """Spans of personal data in every whole text, one row per document.

    A null or empty text has no spans. Spans of different pattern kinds may
    overlap; the model's do not overlap any. Repeated rows give repeated results;
    columns other than ``doc_id`` and ``text`` are ignored; an empty table gives
    no rows.
    """
    model = model or train_model()

    def finder():
        def find(texts):
            base = [base_spans(t) for t in texts]
            return list(zip(base, model_spans(model, texts, base)))

        return find

    return report_spans(docs, finder, BASE_KINDS, KINDS)


def personal_data_in_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data found in all documents."""
    return find_personal_data(documents(spark, source_dir))
