"""Tokenization regex for English product names."""

# Abbreviations that keep their trailing period.
ABBREVIATIONS = (
    "adm approx assn asst ave blvd bros capt cmdr co col corp dept dia dr ed esq est etc excl "
    "gen gov hon inc incl intl jr lt ltd maj messrs mfd mfg misc mr mrs ms mt natl no nos pkg pkt "
    "prof pvt qty rd rev sen sgt sr st ste std vol vs wt"
).split()

# Units split from the preceding number. Matched case-insensitively, with an optional plural s.
UNITS = (
    "mcg mg gm gr gram kg kilo kilogram oz ounce lb pound "
    "ml cl dl cc l lt ltr litre liter gal gallon qt "
    "mm cm km mtr metre meter in inch inches ft foot feet yd yard "
    "kb mb gb tb mbps gbps w kw watt v volt amp ah mah hz khz mhz ghz mp rpm "
    "sec min hr hour pc piece pk pack ct count"
).split()

# Suffixes after an apostrophe that become separate tokens.
CLITICS = "s re ve ll d m".split()

POSSESSIVES = ("'s", "'S", "’s", "’S")

_ALPHANUMERIC = r"[\p{L}\p{M}\p{N}]"
_WORD_END = rf"(?!{_ALPHANUMERIC})"
_NUMBER = r"\d++(?:[.,/]\d++)*+"
_CLITIC = rf"['’](?i:{'|'.join(CLITICS)}){_WORD_END}"
_NEGATION = rf"(?i:n['’]t){_WORD_END}"
# An uppercase G or M after a single digit is part of a name (5G, 3M), not a unit.
_UNIT = rf"(?:(?i:(?:{'|'.join(UNITS)})s?)|[gm]|(?<=[\d.,]\d)[GM]){_WORD_END}"
_WORD_WITH_DIGIT = rf"(?=\p{{L}}*+\d){_ALPHANUMERIC}++"
_CODE_PART = rf"(?:[-/.]{_WORD_WITH_DIGIT}|[-/]\p{{L}}{{1,3}}{_WORD_END})"

# Order matters: at each position, the first matching pattern determines the token.
_TOKEN_PATTERNS = {
    "unit after an amount": rf"(?<=\d){_UNIT}",
    "initials, as in U.S.A.": rf"(?:\p{{L}}\.){{2,}}+{_WORD_END}",
    "abbreviation, as in Ltd.": rf"(?i:{'|'.join(ABBREVIATIONS)})\.(?!\p{{L}})",
    "with or without, as in w/o": rf"(?i:w/o{_WORD_END}|w/)",
    "clitic, as in men's": rf"(?<=\S){_CLITIC}",
    "verb before a negation, as in don't": rf"\p{{L}}+(?={_NEGATION})",
    "model code, as in RX-7-GT": (
        rf"\p{{L}}{_ALPHANUMERIC}*+(?:-\p{{Lu}}{{1,3}}(?=-))?[-/.]{_WORD_WITH_DIGIT}{_CODE_PART}*+"
    ),
    "model code, as in X200-GT": rf"(?=\p{{L}}){_WORD_WITH_DIGIT}{_CODE_PART}++",
    "model code, as in 55-QX900": (
        rf"\d{_ALPHANUMERIC}*+(?=-\p{{L}}|[/.]\p{{L}}++\d)(?!-{_UNIT}(?!-\d)){_CODE_PART}++"
    ),
    "amount before a unit, as in 200g or 6x30ml": rf"{_NUMBER}(?:[xX]{_NUMBER})*+(?={_UNIT})",
    "number, as in 1,299.00 or 3/4": rf"{_NUMBER}{_WORD_END}",
    "word, as in O'Neil or A&B": rf"{_ALPHANUMERIC}++(?:(?!{_CLITIC})[.'’&]{_ALPHANUMERIC}++)*+",
    "symbol": r"\p{S}",
}

ENGLISH_TOKEN_PATTERN = "|".join(_TOKEN_PATTERNS.values())
