-- The mean of the decimal column "price" at five places, halves away from zero, in integer arithmetic.
(sign(sum(price)) * ((abs(sum(price) * 200000)::HUGEINT + count(*)) // (2 * count(*)))::BIGINT * 0.00001)::DECIMAL(10,
    5)
