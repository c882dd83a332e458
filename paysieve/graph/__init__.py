"""The buyer-to-seller graph. Algorithms take edges between numeric node ids; `network` maps them to accounts."""
