"""Signatures of licenses and rights notices, most specific first.

Each rule is a license label, its gate and a regular expression over lower-cased text.
The gate names words, as runs of letters, of which at least one must occur before the
expression is tried: each alternative of the expression must contain one.
``~`` in an expression stands for a gap between words: white space, punctuation or
comment marks. Families of numbered licenses are spelled out from their versions.
"""

from __future__ import annotations

from typing import NamedTuple

GAP = r"[\s\W_]{1,12}"


class Rule(NamedTuple):
    """A signature: what it says, how sure it is, which words gate it, and its expression."""

    label: str
    confidence: float
    gate: tuple[str, ...]
    pattern: str


def expression(rule: Rule) -> str:
    """The regular expression of a rule, gaps spelled out."""
    return rule.pattern.replace("~?", f"(?:{GAP})?").replace("~", GAP)


def _with_versions(*words: str) -> tuple[str, ...]:
    """Words alone and with the "v" of a version number attached, as in "gplv3"."""
    return tuple(dict.fromkeys(word + v for word in words for v in ("", "v", "ver", "version")))


_VERSION = r"(?:~?\(?(?:version|v\.?|ver\.?))?~?"

_CREATIVE_COMMONS = {
    "by-nc-sa": r"attribution~non~?commercial~share~?alike",
    "by-nc-nd": r"attribution~non~?commercial~no~?deriv(?:ative)?s?(?:~works)?",
    "by-nc": r"attribution~non~?commercial",
    "by-sa": r"attribution~share~?alike",
    "by-nd": r"attribution~no~?deriv(?:ative)?s?(?:~works)?",
    "by": r"attribution",
}

_GNU = {
    "agpl": r"(?:gnu~)?affero~general~public~licen[cs]e|agpl",
    "lgpl": r"(?:gnu~)?(?:lesser|library)~general~public~licen[cs]e|lgpl",
    "gpl": r"(?:gnu~)?general~public~licen[cs]e|gpl",
    "gfdl": r"(?:gnu~)?free~documentation~licen[cs]e|gfdl",
}

# Label, expression of the name, versions: licenses that are cited by name and number.
_NUMBERED = [
    ("apache", r"apache(?:~software)?(?:~licen[cs]e)?", ("2.0", "1.1", "1.0")),
    ("mpl", r"(?:mozilla~public~licen[cs]e|mpl)", ("2.0", "1.1", "1.0")),
    ("epl", r"(?:eclipse~public~licen[cs]e|epl)", ("2.0", "1.0")),
    ("eupl", r"(?:european~union~public~licen[cs]e|eupl)", ("1.2", "1.1", "1.0")),
    ("cddl", r"(?:common~development~and~distribution~licen[cs]e|cddl)", ("1.1", "1.0")),
    ("cpl", r"common~public~licen[cs]e", ("1.0",)),
    ("osl", r"open~software~licen[cs]e", ("3.0", "2.1", "2.0", "1.1", "1.0")),
    ("afl", r"academic~free~licen[cs]e", ("3.0", "2.1", "2.0", "1.2", "1.1")),
    ("artistic", r"artistic~licen[cs]e", ("2.0", "1.0")),
    ("bsl", r"boost~software~licen[cs]e", ("1.0",)),
    ("lppl", r"(?:latex~project~public~licen[cs]e|lppl)", ("1.3c", "1.3a", "1.2", "1.1", "1.0")),
    ("ofl", r"(?:sil~)?open~font~licen[cs]e", ("1.1", "1.0")),
    ("zpl", r"zope~public~licen[cs]e", ("2.1", "2.0", "1.1")),
    ("apsl", r"apple~public~source~licen[cs]e", ("2.0", "1.2", "1.1", "1.0")),
    ("npl", r"netscape~public~licen[cs]e", ("1.1", "1.0")),
    ("qpl", r"q~public~licen[cs]e", ("1.0",)),
    ("rpl", r"reciprocal~public~licen[cs]e", ("1.5", "1.1")),
    ("sspl", r"server~side~public~licen[cs]e", ("1.0", "1")),
    ("busl", r"business~source~licen[cs]e", ("1.1", "1.0")),
    ("elastic", r"elastic~licen[cs]e", ("2.0", "1.0")),
    ("cecill", r"cecill", ("2.1", "2.0", "1.1", "1.0")),
    ("polyform", r"polyform~(?:noncommercial|small~business|strict|shield)~licen[cs]e", ("1.0.0",)),
    ("odbl", r"(?:open~database~licen[cs]e|odbl)", ("1.0",)),
    ("odc-by", r"open~data~commons~attribution~licen[cs]e", ("1.0",)),
    ("etalab", r"(?:etalab~)?(?:licence~ouverte|open~licen[cs]e)", ("2.0", "1.0")),
    ("ogl", r"open~government~licen[cs]e", ("3.0", "2.0", "1.0")),
    ("dl-de-by", r"datenlizenz~deutschland~namensnennung", ("2.0", "1.0")),
    ("unicode", r"unicode~licen[cs]e", ("3.0", "v3")),
    ("php", r"php~licen[cs]e", ("3.01", "3.0")),
    ("python", r"(?:python~software~foundation~licen[cs]e|psf~licen[cs]e)", ("2.0", "2")),
]

# Notices and texts that are known by their wording. Label, confidence, gate, expression.
_WORDINGS = [
    ("spdx", 1.0, ("spdx",), r"spdx~licen[cs]e~identifier\W{1,4}[\w.+-]+"),
    ("mit", 1.0, ("permission",), r"permission~is~hereby~granted~free~of~charge~to~any~person~obtaining~a~copy~of~this~software"),
    ("isc", 1.0, ("permission",), r"permission~to~use~copy~modify~and~?(?:or~)?distribute~this~software~for~any~purpose"),
    ("bsd-3-clause", 1.0, ("neither",), r"neither~the~names?~of~.{1,120}?nor~the~names?~of~its~contributors"),
    ("bsd-2-clause", 0.9, ("redistributions", "redistribution"), r"redistribution~and~use~in~source~and~binary~forms"),
    ("bsd", 0.8, ("redistributions",), r"redistributions~of~source~code~must~retain~the~above~copyright~notice"),
    ("zlib", 1.0, ("provided",), r"this~software~is~provided~as~is~without~any~express~or~implied~warranty"),
    ("unlicense", 1.0, ("unencumbered",), r"free~and~unencumbered~software~released~into~the~public~domain"),
    ("wtfpl", 1.0, ("wtfpl", "fuck"), r"wtfpl|do~what~the~fuck~you~want~to~public~licen[cs]e"),
    ("apache-2.0", 1.0, ("apache",), r"apache\.org/licenses/license-2\.0"),
    ("gpl", 0.9, ("gnu",), r"gnu\.org/(?:copyleft|licenses)/gpl"),
    ("lgpl", 0.9, ("gnu",), r"gnu\.org/(?:copyleft|licenses)/lgpl"),
    ("agpl", 0.9, ("gnu",), r"gnu\.org/licenses/agpl"),
    ("gpl", 0.9, ("redistribute",), r"you~can~redistribute~it~and~or~modify~it~under~the~terms~of~the~gnu"),
    ("mpl-2.0", 1.0, ("mozilla",), r"mozilla\.org/mpl/2\.0"),
    ("cc0", 1.0, ("cc", "waived"), r"cc0(?:~1\.0)?(?:~universal)?|waived~all~copyright~and~related"),
    ("public-domain", 0.9, ("domain", "domaine", "dominio", "gemeinfrei"), r"(?:in|into|to)~the~public~domain|domaine~public|dominio~p[úu]blico|gemeinfrei"),
    ("pddl", 1.0, ("dedication",), r"public~domain~dedication~and~licen[cs]e"),
    ("mit-0", 1.0, ("mit",), r"mit~no~attribution|\bmit-0\b"),
    ("bsd-3-clause", 1.0, ("bsd",), r"(?:new|modified|revised|3~clause|three~clause)~bsd(?:~licen[cs]e)?|bsd~(?:3|three)~clause"),
    ("bsd-2-clause", 1.0, ("bsd",), r"(?:simplified|freebsd|2~clause|two~clause)~bsd(?:~licen[cs]e)?|bsd~(?:2|two)~clause"),
    ("bsd-4-clause", 1.0, ("bsd",), r"(?:original|old|4~clause|four~clause)~bsd(?:~licen[cs]e)?|bsd~(?:4|four)~clause"),
    ("bsd-0-clause", 1.0, ("bsd", "0bsd"), r"\b0bsd\b|zero~clause~bsd"),
    ("mit", 0.9, ("mit", "expat"), r"(?:the~)?(?:mit|expat)~licen[cs]e[d]?|licen[cs]ed~under~(?:the~)?mit\b"),
    ("isc", 0.9, ("isc",), r"\bisc~licen[cs]e"),
    ("bsd", 0.8, ("bsd",), r"\bbsd~(?:style~)?licen[cs]e|under~(?:the~)?bsd\b"),
    ("zlib", 0.9, ("zlib", "libpng"), r"\b(?:zlib|libpng)(?:~libpng)?~licen[cs]e"),
    ("ncsa", 0.9, ("ncsa", "illinois"), r"university~of~illinois~(?:ncsa~)?open~source~licen[cs]e|\bncsa~licen[cs]e"),
    ("openssl", 0.9, ("openssl", "ssleay"), r"\b(?:openssl|ssleay)~licen[cs]e"),
    ("postgresql", 0.9, ("postgresql",), r"\bpostgresql~licen[cs]e"),
    ("curl", 0.9, ("curl",), r"\bcurl~licen[cs]e"),
    ("ruby", 0.9, ("ruby",), r"\bruby~licen[cs]e"),
    ("perl", 0.9, ("perl",), r"under~the~same~terms~as~perl(?:~itself)?"),
    ("vim", 0.9, ("vim",), r"\bvim~licen[cs]e"),
    ("json", 0.9, ("evil",), r"software~shall~be~used~for~good~not~evil"),
    ("beerware", 0.9, ("beer", "beerware"), r"beer~?ware(?:~licen[cs]e)?|buy~me~a~beer~in~return"),
    ("ms-pl", 0.9, ("microsoft", "ms"), r"microsoft~public~licen[cs]e|\bms~pl\b"),
    ("ms-rl", 0.9, ("microsoft", "ms"), r"microsoft~reciprocal~licen[cs]e|\bms~rl\b"),
    ("ibm-pl", 0.9, ("ibm",), r"\bibm~public~licen[cs]e"),
    ("intel", 0.8, ("intel",), r"\bintel~open~source~licen[cs]e"),
    ("nasa", 0.9, ("nasa",), r"\bnasa~open~source~agreement"),
    ("w3c", 0.9, ("w",), r"\bw3c~(?:software~(?:notice~and~)?)?licen[cs]e"),
    ("openrail", 0.9, ("openrail", "rail", "responsible"), r"\b(?:bigscience~|creativeml~)?open~?rail(?:~m)?\b|responsible~ai~licen[cs]e"),
    ("llama", 0.9, ("llama",), r"\bllama~[\d.]*~?community~licen[cs]e"),
    ("gemma", 0.8, ("gemma",), r"\bgemma~terms~of~use"),
    ("cdla-permissive", 0.9, ("agreement", "cdla"), r"community~data~licen[cs]e~agreement~permissive|\bcdla~permissive"),
    ("cdla-sharing", 0.9, ("agreement", "cdla"), r"community~data~licen[cs]e~agreement~sharing|\bcdla~sharing"),
    ("copyleft", 0.6, ("copyleft",), r"\bcopyleft\b"),
    ("non-commercial", 0.7, ("commercial", "noncommercial"), r"(?:for~)?non~?commercial~(?:use|purposes?)~only|not~for~commercial~use"),
    ("no-derivatives", 0.7, ("derivative", "derivatives"), r"no~derivative(?:s|~works)~(?:are~)?(?:allowed|permitted)"),
    ("personal-use", 0.7, ("personal",), r"for~personal~(?:and~non~?commercial~)?use~only"),
    ("evaluation", 0.7, ("evaluation",), r"for~evaluation~purposes~only"),
    ("no-ai-training", 0.9, ("train", "training", "machine", "mining"), r"(?:may|must|shall)~not~be~used~(?:for|to)~(?:the~)?(?:train(?:ing)?|machine~learning|text~and~data~mining)"),
    ("tdm-reserved", 0.9, ("mining",), r"text~and~data~mining~(?:rights~)?(?:is~|are~)?(?:expressly~)?reserved"),
    ("confidential", 0.7, ("confidential",), r"(?:strictly|proprietary~and|company)~confidential|confidential~and~proprietary"),
    ("proprietary", 0.8, ("proprietary",), r"proprietary~(?:software|licen[cs]e|and~not~for~distribution)"),
    ("no-reproduction", 0.8, ("reproduced", "reproduction"), r"(?:may~not~be|no~part~.{0,60}?may~be)~reproduced|reproduction~(?:is~)?(?:strictly~)?(?:prohibited|forbidden)"),
    ("no-reproduction", 0.8, ("reproduction", "reproducción", "vervielfältigung"), r"reproduction~interdite|prohibida~(?:la~|su~)?reproducci[óo]n|vervielfältigung~(?:ist~)?(?:verboten|untersagt)"),
    ("by-permission", 0.7, ("permission", "permissions"), r"(?:reprinted|reproduced|used)~(?:with|by)~(?:kind~)?permission"),
    ("reserved", 0.9, ("réservés", "reservados", "vorbehalten", "riservati"), r"tous~droits~réservés|todos~los~derechos~reservados|alle~rechte~vorbehalten|tutti~i~diritti~riservati"),
    ("some-reserved", 0.7, ("rights",), r"some~rights~reserved"),
    ("reserved", 0.9, ("rights",), r"all~rights~reserved"),
    ("free-license", 0.5, ("free", "freien", "libre"), r"(?:under|sous|unter|bajo)~(?:a~|une~|einer~|una~)?(?:free|libre|freien)~(?:licen[cs]ia|licen[cs]e|lizenz)"),
    ("copyright", 0.6, ("copyright",), r"copyright~(?:\(?c\)?~)?(?:19|20)\d\d(?:~?[-–,]~?(?:19|20)?\d\d)*"),
    ("copyright", 0.6, ("©",), r"©~?(?:19|20)\d\d"),
    ("licensed", 0.4, ("licensed", "licenced"), r"licen[cs]ed~(?:under|to|by)"),
]


def _rules() -> list[Rule]:
    rules = []
    for label, name in _CREATIVE_COMMONS.items():
        short = label.replace("-", "~")
        for version in ("4.0", "3.0", "2.5", "2.0", "1.0"):
            number = version.replace(".", r"\.")
            rules += [
                Rule(f"cc-{label}-{version}", 1.0, ("creativecommons",), rf"creativecommons\.org/licenses/{label}/{number}"),
                Rule(f"cc-{label}-{version}", 1.0, ("cc",), rf"\bcc~{short}~{number}"),
                Rule(f"cc-{label}-{version}", 1.0, ("creative",), rf"creative~commons~{name}(?:~\d\.\d)?(?:~international)?~{number}"),
            ]
        rules += [
            Rule(f"cc-{label}", 0.9, ("cc",), rf"\bcc~{short}\b"),
            Rule(f"cc-{label}", 0.9, ("creative",), rf"creative~commons~{name}"),
        ]
    for label, name in _GNU.items():
        gate = ("general", "documentation", *_with_versions(label))
        for version in ("3.0", "3", "2.1", "2.0", "2", "1.3", "1.2", "1.1", "1"):
            number = version.replace(".", r"\.")
            later = r"~?(?:or~(?:\(?at~your~option\)?~)?any~later(?:~version)?|or~later|\+)"
            rules += [
                Rule(f"{label}-{version}-or-later", 1.0, gate, rf"\b(?:{name}){_VERSION}{number}(?!\.?\d){later}"),
                Rule(f"{label}-{version}", 1.0, gate, rf"\b(?:{name}){_VERSION}{number}(?!\.?\d)"),
            ]
        rules.append(Rule(label, 0.9, gate, rf"\b(?:{name})\b"))
    for label, name, versions in _NUMBERED:
        words = [w for w in name.replace("(?:", " ").replace(")?", " ").replace("|", " ").replace(")", " ").replace("~", " ").split()]
        gate = _with_versions(*(w for w in words if w.isalpha()))
        for version in versions:
            number = version.replace(".", r"\.")
            rules.append(Rule(f"{label}-{version}", 1.0, gate, rf"\b{name}{_VERSION}{number}(?!\.?\d)"))
        rules.append(Rule(label, 0.8, gate, rf"\b{name}\b"))
    return rules + [Rule(*wording) for wording in _WORDINGS]


RULES = _rules()
