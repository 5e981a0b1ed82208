FROM valid_as_staged WHERE country = 'usa'
