"""A starter vocabulary of pornography, gambling, drug, piracy and scam terms in URLs, in four languages.

The terms are manually curated. Use ``Vocabulary.from_table`` to load a vocabulary derived from your own crawl.
"""

# A single strict term is enough to block a URL.
STRICT_TERMS = (
    "adult x",
    "blowjob",
    "camgirl",
    "camgirls",
    "creampie",
    "gangbang",
    "hentai",
    "milf",
    "milfs",
    "porn",
    "porno",
    "pornos",
    "pornstar",
    "pornstars",
    "sexcam",
    "sexcams",
    "sexfilme",
    "x rated",
    "casino en ligne",
    "free spins",
    "no deposit bonus",
    "online casino",
    "online casinos",
    "onlinecasino",
    "cialis",
    "kamagra",
    "levitra",
    "viagra",
    "keygen",
    "warez",
    "payday loan",
    "payday loans",
)

# Soft terms also have legitimate uses. The higher the weight, the rarer those uses are.
_SOFT_BY_WEIGHT = {
    0.9: "xxx",
    0.8: "boobs casino casinos escorts kasino nackt nude nudes nulled spam sportsbook sportwetten tragamonedas",
    0.7: "apuestas bets betting erotic erotik escort fetish hookup jackpot sex sexe sexo torrent torrents",
    0.6: "adult backlinks blackjack cams cracked lottery naked pills poker replica roulette sexy slots steroids wetten",
    0.5: "ads bet crack dating followers giveaway spins track",
    0.4: "barato billig bonus cam cheap loans prescription",
    0.3: "buy click download free girls gratis gratuit hot pharmacy videos webcam win",
    0.2: "farm",
}
SOFT_TERMS = {
    term: weight for weight, terms in _SOFT_BY_WEIGHT.items() for term in terms.split()
}

# Neutral words that are concatenated with the terms above in domain names.
COMPOUND_WORD_PARTS = tuple(
    """best big chat city club easy fast games get hub land live mega mobile movies net now online pics play real shop
    site star store super top tube video vip web world zone""".split()
)
