"""A small labelled table of personal data in loose notation, invented to train the field on.

In a line, ``{kind:...}`` marks a span.  Each line is told several times with other
digits and names: ``9`` stands for any digit and ``N`` for a name.  Lines without marks
show prose, numbers and broken text that are nobody's data.
"""

from __future__ import annotations

import random
import re

LINES = """\
write to {email:N at N dot org} if you want to join
mail {email:N (at) N.com} before friday
{email:N (at) N.com} is the address of N
{email:N.N [at] N.org} will answer, or N
her address is {email:N [at] N [dot] net}, as always
contact {email:N.N at N dot co dot uk} for the keys
reach me under {email:N@ N.org} or at home
send it to {email:N @ N.com} please
{email:N99 at N dot com} knows more about it
call {phone:(999) 999-9999} after six
phone {phone:999-999-9999} and ask for N
my number is {phone:999 999 9999}, leave a message
tel. {phone:0999 / 999 99 99} during the day
ring {phone:1 (999) 999-9999} now
or dial {phone:0099 99 9999 9999} from abroad
fax: {phone:999.999.9999} or by post
text me at {phone:+99/999/999999} tonight
pay with {card:9999.9999.9999.9999} by tomorrow
the card {card:9999/9999/9999/9999} was lost in N
charged to {card:9999_9999_9999_9999} last week
card no. {card:9999  9999  9999  9999} expires soon
the server at {ip:299 . 299 . 299 . 299} went down
login from {ip:299-299-299-299} was refused
blocked {ip:299,299,299,299} for a day
host {ip:299[.]299[.]299[.]299} answers slowly
in 1999 there were 99 boats in the harbour of N
they counted 9999 sheep and 999 cows in 1999
the file holds 9999999999999999 at its end
number 9999999999999999 in the long list of N
version 9.9.9 came after 9.9 and before 99.9
chapter 99 ends on page 999 with a dot on the map
from 9:99 to 99:99 at the station of N
it cost 9,999,999 crowns or 99 % of the rest
the key is "a99c9f99b9e9999d99aa9999c9ff9b99" as before
order 999-99-9 of the year 2099 has arrived
section 9 (9) of 99 pages, see table 9-9
the score was 9-9 and later 99 : 99 at half time
licence 9.9 of 2099 holds for all 99 parts
a red dot at the end of the line of 99 trees
the boat lay still in the grey harbour of N, and nobody on the shore spoke a word.
They waited at the gate. Nobody came! Was it too late? At dawn N and N went home.
look at this: the house at the end of the road (at least its roof) is still there
she sat at home; he was at work. "Not at all," said N, and they laughed at it
N is the name of a river - and of a town, a street, and a hill in the north.
first line
Second Line Of The Title: N and the N
And*** the%%% N$$$ at### river&&& of### N.*** It%%% wa$$$ N&&& to%%% at*** N,### end$$$
see www.N.com or N.org for more, or look at N.com at any time
the file N.txt is at N/N.py and the class is N.N(N) with @N above it
# N @ N | N <N> at [N] == N; return N.N at N
""".splitlines()
NAMES = "anna bruno carla dmitri elif farah goran hanna igor june kofi lena marta nils olga pavel river stone cloud maple".split()
KINDS = ("email", "ip", "card", "phone")


def luhn(digits: str) -> bool:
    """The check sum of card numbers."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def told(line: str, draw: random.Random) -> tuple[str, list[tuple[int, int, int]]]:
    """One telling of a line, with its spans as kind, start and end."""
    text, spans = "", []
    for part in re.split(r"(\{.*?\})", line):
        kind, _, body = part[1:-1].partition(":") if part.startswith("{") else ("", "", part)
        while True:
            said = re.sub("299|9|N", lambda m: str(draw.randrange(256)) if m[0] == "299" and kind == "ip" else draw.choice(NAMES) if m[0] == "N" else re.sub("9", lambda _: str(draw.randrange(10)), m[0]), body)
            digits = re.sub("[^0-9]", "", said)
            if len(digits) < 13 or kind not in ("card", "") or luhn(digits) == (kind == "card"):
                break
        if kind:
            spans.append((KINDS.index(kind), len(text), len(text) + len(said)))
        text += said
    return text, spans


def examples(copies: int = 12, seed: int = 5) -> list[tuple[str, list[tuple[int, int, int]]]]:
    """The table: every line ``copies`` times."""
    draw = random.Random(seed)
    return [told(line, draw) for line in LINES for _ in range(copies)]
