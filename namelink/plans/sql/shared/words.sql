list_filter(string_split($1, ' '), lambda word: word <> '')
