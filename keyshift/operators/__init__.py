"""DataFrame operators of the statistics store: migration, keys, profiles,
lookups, relations, fact and batch-log reports, and ordered sequences."""
