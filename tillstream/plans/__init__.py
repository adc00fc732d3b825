"""Jobs built from the operators: invoice flattening and notifications,
word counts, table checks and the streaming jobs that run them."""
