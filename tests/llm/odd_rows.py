"""Texts made up for the tests that every operator on texts has to survive."""

ODD_TEXTS = [
    None,
    "",
    " ",
    "one",
    "The quick  brown fox\n\n jumps over\tthe lazy dog. ",
    "  leading, trailing  \n",
    "ΑΣ ΟΔΟΣ Σ café café  x y z　w \x1cfoo \x1c",
    "a<|endoftext|>b <|startoftext|> c  <|endoftext|>  d",
    "it's we'll I'M 12345 x1y2 !!?? ... ́alone \U0001f600\U0001f600",
    "same text twice",
    "same text twice",
    "\0null \0byte",
    "word " * 30_000,
    "unbroken" * 20_000,
]
