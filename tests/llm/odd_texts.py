"""Texts that several tests share."""

#: Made-up texts with the odd cases every operator must define: NULL, empty, repeated rows, ties, a NULL id.
PROSE = " ".join(f"word{i % 97} of the plain text number{i}," for i in range(60))
