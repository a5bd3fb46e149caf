"""Given names by script and gender, to find personal names in texts."""

NAMES = {
    ("latin", "f"): """
        Abigail Ada Adele Adriana Agnes Agnieszka Aisha Alejandra Alessandra Alexandra Alice Alicia Alina Allison Amanda Amber Amelia Amélie
        Amina Amy Ana Andrea Angela Angelika Angelina Anita Anja Ann Anna Anne Annette Annika Antonia Ashley Astrid Audrey Aurélie Ava Barbara
        Beate Beatrice Beatriz Bettina Betty Beverly Birgit Brenda Brigitte Brittany Camila Camille Carla Carmen Carol Caroline Carolyn Catherine
        Cecilia Céline Charlotte Chiara Chloe Chloé Christina Christine Cindy Claire Clara Claudia Colette Cristina Cynthia Daniela Danielle Deborah
        Debra Denise Diana Diane Donna Dorothy Edith Eileen Elena Eleanor Elisa Elisabeth Élise Elizabeth Ella Ellen Elke Emily Emma Erika Esther
        Eva Evelyn Fatima Fernanda Fiona Florence Frances Franziska Francesca Françoise Gabriela Gabriele Geneviève Gisela Giulia Gloria Grace Greta
        Gudrun Hannah Hanna Heather Heidi Heike Helen Helena Helga Hélène Ines Inge Ingrid Irene Isabel Isabella Isabelle Jacqueline Jana Jane Janet
        Janice Jasmin Jean Jennifer Jessica Joan Joanna Johanna Josephine Joyce Juana Judith Judy Julia Juliana Julie Juliette Karen Karin Katarina
        Katarzyna Kate Katharina Katherine Kathleen Kathryn Katja Katrin Kelly Kerstin Kimberly Kristin Larissa Laura Lauren Layla Lea Lena Leonie
        Leila Linda Lisa Louise Lucia Lucía Lucie Lucy Luisa Madison Magdalena Małgorzata Manuela Margaret Margarita Margit Maria María Marie Marina
        Marion Marlene Marta Martha Martina Mary Mathilde Megan Melanie Melissa Mercedes Mia Michelle Monica Monika Monique Nadia Nadine Nancy
        Natalia Natalie Nathalie Nicole Nina Nora Olga Olivia Pamela Paola Patricia Paula Pauline Petra Pilar Priya Rachel Rebecca Regina Renate
        Rita Rosa Rosemary Ruth Sabine Sabrina Samantha Sandra Sara Sarah Sharon Shirley Silke Silvia Simone Sofia Sofía Sonja Sophia Sophie Stefanie
        Stephanie Susan Susanne Svetlana Sylvia Sylvie Tamara Tanja Tatiana Teresa Theresa Tiffany Ulrike Ursula Valentina Valerie Vanessa Vera
        Verónica Veronika Victoria Virginia Virginie Wendy Xenia Yasmin Yolanda Yvonne Zoe Zuzana""",
    ("latin", "m"): """
        Aaron Abdul Abraham Adam Adrian Ahmed Alain Alan Albert Alberto Alejandro Alessandro Alex Alexander Alexandre Alfred Ali Álvaro Anders Andreas
        Andrés Andrew Andrzej André Ángel Anthony Antoine Anton Antonio Arnold Arthur Arturo Axel Benjamin Bernard Bernd Bernhard Bill Björn Bob Brandon
        Brian Bruce Bruno Carl Carlos Charles Christian Christoph Christophe Christopher Claude Clemens Craig Daniel Dave David Dennis Diego Dieter
        Dimitri Dirk Dominik Donald Douglas Dylan Edgar Eduardo Edward Elias Emil Emilio Emmanuel Enrique Eric Erich Erik Ernst Ethan Étienne Eugene
        Fabian Felipe Felix Ferdinand Fernando Florian Francesco Francis Francisco Franck Frank François Franz Fred Frederick Friedrich Fritz Gabriel Gary
        Georg George Georges Gerald Gerhard Gérard Gilbert Giovanni Giuseppe Gregor Gregory Guillaume Günter Günther Gustav Guy Hans Harald Harold Harry
        Hassan Heinrich Heinz Helmut Henri Henrik Henry Herbert Hermann Holger Horst Howard Hugo Ian Ibrahim Ignacio Igor Ivan Jack Jacob Jacques Jakob
        Jakub James Jan Jason Javier Jeffrey Jens Jeremy Jérôme Jerry Jesús Jim Joachim João Joe Joel Johan Johann Johannes John Jonas Jonathan Jordan
        Jorge José Josef Joseph Joshua Juan Jules Julian Julien Jürgen Justin Karl Karsten Keith Kenneth Kevin Klaus Konrad Krzysztof Kurt Kyle Lars
        Larry Laurent Lawrence Leo Leon Leonard Liam Logan Lorenzo Louis Luc Luca Lucas Ludwig Luigi Luis Luiz Lukas Maksim Manfred Manuel Marc Marcel
        Marco Marcos Marcus Mario Mark Markus Martin Mateo Matteo Matthew Matthias Maurice Max Maximilian Mehmet Michael Michał Michel Miguel Mike
        Mohamed Mohammad Mohammed Moritz Muhammad Mustafa Nathan Nicholas Nicolas Niels Niklas Nikolaus Noah Norbert Olaf Oliver Olivier Omar Oscar
        Oskar Otto Pablo Pascal Patrick Paul Pavel Pedro Peter Philip Philipp Philippe Pierre Piotr Rafael Rainer Raj Ralf Ralph Ramón Raúl Raymond
        René Ricardo Richard Robert Roberto Rodrigo Roger Roland Rolf Roman Ronald Rudolf Russell Ryan Salvador Samuel Scott Sean Sebastian Sébastien
        Sergio Siegfried Simon Stefan Stéphane Stephen Steve Steven Sven Theodor Thierry Thomas Tim Timothy Tobias Tom Tomás Tomasz Torsten Tyler Ulrich
        Uwe Victor Vincent Vladimir Volker Walter Wayne Werner Wilhelm William Wolfgang Xavier Yannick Yusuf Yves Zachary""",
    ("cyrillic", "f"): """
        Александра Алина Алла Анастасия Ангелина Анна Валентина Валерия Варвара Вера Вероника Виктория Галина Дарья Евгения Екатерина Елена Елизавета
        Жанна Зинаида Зоя Инна Ирина Ксения Лариса Лидия Любовь Людмила Маргарита Марина Мария Надежда Наталия Наталья Нина Оксана Ольга Полина Раиса
        Светлана София Софья Тамара Татьяна Ульяна Юлия Яна""",
    ("cyrillic", "m"): """
        Александр Алексей Анатолий Андрей Антон Аркадий Артём Борис Вадим Валентин Валерий Василий Виктор Виталий Владимир Владислав Вячеслав Геннадий
        Георгий Григорий Даниил Денис Дмитрий Евгений Егор Иван Игорь Илья Кирилл Константин Лев Леонид Максим Матвей Михаил Никита Николай Олег Павел
        Пётр Роман Руслан Семён Сергей Станислав Степан Тимофей Фёдор Эдуард Юрий Ярослав""",
}
NAMES = {kind: names.split() for kind, names in NAMES.items()}


def pattern(names: list[str]) -> str:
    """A pattern for exactly these names that shares their beginnings, so that its cost hardly grows with their number."""
    rest = {}
    for name in filter(None, names):
        rest.setdefault(name[0], []).append(name[1:])
    found = "(?:" + "|".join(first + pattern(ends) for first, ends in sorted(rest.items())) + ")" if rest else ""
    return found + "?" * bool(found and "" in names)
