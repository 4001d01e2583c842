'^[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)$'
