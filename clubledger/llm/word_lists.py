"""Small English word lists."""

# Words that are capitalised only at the start of a sentence.
FUNCTION_WORDS = """
    a about after all also an and any are as at be because before both but by calculate can compute did do does during
    each every find for from given had has have he her here his how however i if in is it its last let many most my
    next no not now of on or our please she since so some suppose that the their then there these they this those to
    today was we were what when where which while who why will with yesterday you your
"""

NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety dozen
"""
SCALE_WORDS = "hundred thousand million billion"

# Units of length, mass, volume, time, speed and currency.
UNIT_WORDS = """
    mm cm m km millimeter millimeters centimeter centimeters meter meters metre metres kilometer kilometers kilometre
    kilometres inch inches ft foot feet yard yards mile miles
    mg g kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons tonne tonnes
    ml liter liters litre litres cup cups pint pints quart quarts gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years
    mph kph knots degree degrees percent
    cent cents dollar dollars euro euros yen rupee rupees peso pesos usd eur gbp
"""
UNIT_SYMBOLS = "$€£¥₹%°"
