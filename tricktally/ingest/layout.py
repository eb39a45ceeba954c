"""The log format: section markers and the Java regular expressions that lines must match.

Example round, where ``(0)ann`` is a *player tag* consisting of a seat digit and a name::

    ---------------Gr.Tichukarten------------------
    (0)ann S2 S3 ...                                   four lines with the first eight cards
    ---------------Startkarten------------------
    (0)ann S2 S3 ...                                   four lines with all fourteen
    Grosses Tichu: (2)cat                              any number of Grand calls
    Schupfen:
    (0)ann gibt: bob: S2 - cat: SA - dan: S3 -         four lines of gives: left, partner, right
    BOMBE: (1)bob (3)dan                               optional: who holds a bomb
    ---------------Rundenverlauf------------------
    Tichu: (0)ann                                      the moves: a small call,
    (0)ann: Ma                                         a play,
    Wunsch:8                                           a wish,
    (1)bob passt.                                      a pass,
    Drache an: (1)bob                                  the gift of the Dragon's trick
    Ergebnis: 100 - 0                                  the scores of the even and the odd seats
"""

# Literal tokens of the log format. Markers and separators match only with their trailing newline.
ROUND_MARKER = "---------------Gr.Tichukarten------------------\n"
START_MARKER = "---------------Startkarten------------------\n"
GIVES_MARKER = "Schupfen:\n"
BODY_MARKER = "---------------Rundenverlauf------------------\n"
GAME_SEPARATOR = "--END GAME--\n"
WISH_PREFIX = "Wunsch:"
SCORE_WORD = "Ergebnis"

# Characters removed when trimming text.
WHITESPACE = " \t\r\n"

# These patterns never backtrack, so matching takes linear time and constant stack space, even on long malformed lines.
_NAME = r"(?>[^ :\n]*)"
_CARD = r"(?>[^ :\n]+)"
_PLAYER_TAG = rf"\([0-3]\){_NAME}"
_SPACED_CARDS = rf"(?: {_CARD})++"
REST_OF_LINE = r"(?>[^\n]*)"
# The part of a play line after the seat digit. The group captures the cards, each with its leading space.
REST_OF_PLAY = rf"\){_NAME}:({_SPACED_CARDS}) *+"


def _seat_lines_pattern(content: str) -> str:
    return "".join(rf"\({seat}\){_NAME}{content} *+\n" for seat in range(4))


# Anchored patterns that match an entire value.
HEADER = (
    rf"\A{_seat_lines_pattern(_SPACED_CARDS)}"
    rf"{START_MARKER}{_seat_lines_pattern(_SPACED_CARDS)}"
    rf"(?:(?!{GIVES_MARKER}){REST_OF_LINE}\n)*+"
    rf"{GIVES_MARKER}{_seat_lines_pattern(f' gibt:(?: {_NAME}: {_CARD} -){{3}}')}"
    rf"(?:BOMBE:(?: {_PLAYER_TAG})++ *+\n)?\z"
)
SCORE_LINE = rf"\A{SCORE_WORD}: (-?[0-9]{{1,9}}) - (-?[0-9]{{1,9}}) *+\z"
GAME_ID = r"\A[0-9]{1,18}\z"

# Patterns for each kind of move, excluding the surrounding newlines. The most frequent come first.
PASS = rf"{_PLAYER_TAG} passt\. *+"
PLAY = rf"\([0-3]{REST_OF_PLAY}"
CALL = rf"Tichu: \(([0-3])\){_NAME} *+"
DRAGON_GIFT = rf"Drache an: \([0-3]\)({_NAME}) *+"
MOVES = {
    "pass": PASS,
    "play": PLAY,
    "call": CALL,
    "dragon": DRAGON_GIFT,
    "wish": WISH_PREFIX + REST_OF_LINE,
}
