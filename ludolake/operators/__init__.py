"""Generic DataFrame operators, parameterized by column names and rules, with no game-specific logic."""
