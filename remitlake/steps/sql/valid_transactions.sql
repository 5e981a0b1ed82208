FROM valid_as_staged
